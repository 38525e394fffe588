"""Connected groups of visitors that share an address on the same day.

The graph is bipartite: visitors on one side, (day, address) groups on the
other.  Labels start as each visitor's own token and the smallest label is
propagated visitor -> group -> visitor until nothing changes.  After each
propagation every visitor also takes its label's own label (pointer
jumping), so a long chain of linked visitors collapses in a logarithmic
number of rounds instead of one round per two links.  Each round is
two joins and two min-aggregations (combined map-side, so a shared gateway
with many visitors costs one partial row per task); adaptive execution
splits skewed join partitions.  Labels are checkpointed to the shared
checkpoint folder every round, so the plan stays one round deep and a lost
executor never replays earlier rounds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.operators.analytics import day, usable_address, visitor
from hourtally.plans.workspace import checkpoint_root


def visitor_links(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Visitor nodes and distinct (visitor, group) links of one day's address."""
    named = enriched.where(visitor().isNotNull())
    nodes = named.select("lex_id").distinct()
    links = (
        named.where(usable_address())
        .select("lex_id", F.concat_ws("\u0001", day(), F.col("ip_address")).alias("grp"))
        .distinct()
    )
    return nodes, links


def min_label_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(lex_id, component) with component the smallest token reachable."""
    checkpoint_root(nodes.sparkSession)
    links = links.checkpoint(eager=True)
    labels = nodes.select("lex_id", F.col("lex_id").alias("label")).checkpoint(eager=True)
    while True:
        group_min = links.join(labels, "lex_id").groupBy("grp").agg(F.min("label").alias("glabel"))
        offered = links.join(group_min, "grp").groupBy("lex_id").agg(F.min("glabel").alias("offer"))
        updated = labels.join(offered, "lex_id", "left").select(
            "lex_id",
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
            (F.col("offer") < F.col("label")).alias("_moved"),
        )
        # Labels only ever decrease and stay inside the component, so the label
        # of a visitor's label is at most its own label.
        hop = updated.select(F.col("lex_id").alias("_via"), F.col("label").alias("_hop"))
        jumped = updated.join(hop, F.col("label") == F.col("_via"), "left").select(
            "lex_id", F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label"), "_moved"
        )
        jumped = jumped.checkpoint(eager=True)
        moved = jumped.where(F.col("_moved")).limit(1).count()
        labels = jumped.select("lex_id", "label")
        if moved == 0:
            return labels.withColumnRenamed("label", "component")


def ip_visitor_components(enriched: DataFrame) -> DataFrame:
    """Each visitor, the smallest token of its component, and the component size."""
    nodes, links = visitor_links(enriched)
    comp = min_label_components(nodes, links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select("lex_id", "component", "component_size")
