"""hourtally: hourly request-log reporting on Spark.

The library reads landed request logs (raw CSV lines or the typed request
table), keeps valid requests, derives the report's flags and labels, and
aggregates them first per visitor and then per reporting dimension.  It also
writes the report per hour as ORC or CSV, sorts fixed-width records globally,
and offers the analytic and streaming views built on the same request model.

Every transformation is a ``DataFrame -> DataFrame`` function built from
native Spark expressions, so Catalyst can prune, push down and code-generate
the whole plan.
"""
