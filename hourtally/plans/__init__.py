"""Jobs that run the operators end to end, with their sinks."""
