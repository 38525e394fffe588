"""DataFrame operators of the report and its analytic views."""
