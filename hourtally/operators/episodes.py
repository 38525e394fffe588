"""Partner matches found within a visitor's session.

An episode is a run of unmatched requests followed by a run of matched ones.
Requests are read in order within half-hour slots, which no session break can
split; slots then pass on only how they begin and end and how many episodes
they open.  So a crawler's requests spread over its slots, and what is ordered
per visitor is one row per slot.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourtally.functions.hours import event_millis
from hourtally.operators.analytics import SESSION_GAP_MILLIS, number_sessions, visitor

UNMATCHED, MATCHED = 0, 1


def _ordered_requests(enriched: DataFrame) -> DataFrame:
    """Requests counted per visitor, time and kind, with the episodes opened so far inside their slot."""
    kind = F.when(F.col("response_count") == 1, MATCHED).when(
        (F.col("req_filter_reasons_count") == 1) & (F.col("response_count") == 0), UNMATCHED
    )
    timed = enriched.where(visitor().isNotNull()).select("lex_id", event_millis(F.col("utc_time")).alias("ms"), kind.alias("kind"))
    slot = F.floor(F.col("ms") / F.lit(SESSION_GAP_MILLIS)).alias("slot")
    counted = timed.where("ms is not null").groupBy("lex_id", slot, "ms", "kind").agg(F.count("*").alias("n"))
    in_slot = Window.partitionBy("lex_id", "slot").orderBy("ms", "kind")
    before = F.last("kind", ignorenulls=True).over(in_slot.rowsBetween(Window.unboundedPreceding, -1))
    opens = ((F.col("kind") == UNMATCHED) & (before == MATCHED)).cast("int")
    flagged = counted.withColumn("opens", F.coalesce(opens, F.lit(0)))
    return flagged.withColumn("opened", F.sum("opens").over(in_slot.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def _slots_in_sessions(requests: DataFrame) -> DataFrame:
    """Each slot's session and the number of the episode that its first request belongs to."""
    place = F.when(F.col("kind").isNotNull(), F.struct("ms", "kind"))
    slots = requests.groupBy("lex_id", "slot").agg(
        F.min("ms").alias("first_ms"),
        F.max("ms").alias("last_ms"),
        F.min_by("kind", place).alias("first_kind"),
        F.max_by("kind", place).alias("last_kind"),
        F.sum("opens").alias("opens"),
    )
    in_session = Window.partitionBy("lex_id", "session_no").orderBy("slot")
    earlier = in_session.rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.last("last_kind", ignorenulls=True).over(earlier), F.lit(MATCHED))
    first_opens = F.coalesce(((F.col("first_kind") == UNMATCHED) & (before == MATCHED)).cast("int"), F.lit(0))
    flagged = number_sessions(slots).withColumn("first_opens", first_opens)
    opened_before = F.coalesce(F.sum(F.col("opens") + F.col("first_opens")).over(earlier), F.lit(0))
    return flagged.select("lex_id", "slot", "session_no", (opened_before + F.col("first_opens")).alias("episode_at_start"))


def session_match_episodes(enriched: DataFrame) -> DataFrame:
    """One row per episode: its requests of both kinds, its first time and the time of its first match.

    At equal times unmatched requests come first.  Requests that are neither
    matched nor unmatched only shape the sessions.  Unmatched requests that no
    match follows in their session form no episode, nor do matches that none precede.
    """
    requests = _ordered_requests(enriched)
    placed = requests.where("kind is not null").join(_slots_in_sessions(requests), ["lex_id", "slot"])
    unmatched, matched = F.col("kind") == UNMATCHED, F.col("kind") == MATCHED
    episodes = placed.groupBy(
        "lex_id", "session_no", (F.col("episode_at_start") + F.col("opened")).cast("int").alias("episode_no")
    ).agg(
        F.sum(F.when(unmatched, F.col("n"))).alias("unmatched_requests"),
        F.sum(F.when(matched, F.col("n"))).alias("matched_requests"),
        F.min(F.when(unmatched, F.col("ms"))).alias("start_ms"),
        F.min(F.when(matched, F.col("ms"))).alias("match_ms"),
    )
    return episodes.where("unmatched_requests is not null and matched_requests is not null")
