"""Operators for preparing training text: filtering, deduplication, packing and scoring.

Every operator takes DataFrames and returns DataFrames; ``queries`` holds the
ready-made runs over a folder of ``documents``, ``pages``, ``labels``,
``benchmark`` and ``conversations`` tables.  Intermediate results are cut with
``checkpoint()`` into the session's shared checkpoint folder, so a lost
executor costs only the tasks it was running.
"""
