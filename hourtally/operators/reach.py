"""Publisher audiences over any span of hours, from stored hourly sketches.

A HyperLogLog sketch of an hour's visitors merges with those of other hours
without counting anyone twice, so a span is answered from one small sketch per
publisher and hour and never from the log.  Merging a sketch again changes
nothing either: summaries of a late or repeated file may simply be added.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.functions.hours import hours_label, label_hours
from hourtally.operators.analytics import visitor

# 2^14 registers: a standard error of 0.8 %, and at most 16 KB a sketch.
SKETCH_LOG_REGISTERS = 14


def hourly_visitor_sketches(enriched: DataFrame) -> DataFrame:
    """(pid, hour, sketch) per publisher and clock hour, ``hour`` counted since the epoch.

    Rows whose ``qtime`` is no real date and hour are left out.  Publishers
    without a named visitor get an empty sketch, which keeps the hour known.
    """
    hour = label_hours(F.col("qtime"))
    timed = enriched.withColumn("hour", hour).where(F.col("qtime") == hours_label(F.col("hour")))
    return timed.groupBy("pid", "hour").agg(F.hll_sketch_agg(visitor(), SKETCH_LOG_REGISTERS).alias("sketch"))


def audience_reach(summaries: DataFrame, span: int) -> DataFrame:
    """Distinct visitors of each publisher in the ``span`` hours that end with each hour.

    ``summaries`` are rows of :func:`hourly_visitor_sketches`, any number per
    publisher and hour.  Each step merges sketches with those a while earlier
    and so up to doubles the hours they cover; overlaps do no harm.  A span of
    n hours thus takes about log2(n) steps instead of n copies of each sketch.
    """
    if span < 1:
        raise ValueError("a span has at least one hour")
    last = summaries.select(F.max("hour")).scalar()
    merged = F.hll_union_agg("sketch").alias("sketch")
    reach = summaries.groupBy("pid", "hour").agg(merged)
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        hours = F.explode(F.array(F.col("hour"), F.col("hour") + F.lit(step)))
        reach = reach.select("pid", hours.alias("hour"), "sketch").groupBy("pid", "hour").agg(merged)
        covered += step
    # A sketch merged with itself is estimated from its registers alone, so the order of rows has no influence.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch")).cast("double")
    found = reach.where(F.col("hour") <= last).select("pid", hours_label(F.col("hour")).alias("qtime"), estimate.alias("visitors_estimate"))
    return found.where("visitors_estimate > 0")
