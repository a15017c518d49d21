"""Connected components of customer IDs linked through shared customer names.

The links form a bipartite graph between IDs and names. Components are found
by label propagation on that graph: every ID starts with itself as label; each
round, a name takes the smallest label among its IDs and an ID the smallest
label among its names. When no label changes, every ID's label is the
smallest ID of its component. Pairs of IDs are never enumerated, so a name
shared by many IDs costs one edge per ID, not one per pair.

Each round is two partially aggregated shuffles over the distinct (ID, name)
edges. Lineage is cut every round with a reliable checkpoint when the session
names a checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.sequence import global_rank
from feedmart.session import materialize


def _cut(df: DataFrame) -> DataFrame:
    return materialize(df)


def id_name_components(rows: DataFrame, id_col: str = "customer_id", name_col: str = "customer_name") -> DataFrame:
    """(id, cluster_id, cluster_size): cluster_id is the smallest id of the component.

    IDs are first ranked in code-point order with a distributed sort, so the
    labels are longs whose minimum is the smallest ID, and every round is a
    hash aggregation. Every round either lowers at least one label or changes
    none and stops, so the loop ends after at most as many rounds as the
    longest shortest path in the graph; it has no cap that could cut it short.
    """
    ids = rows.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id")).distinct()
    ranked = _cut(global_rank(ids, [F.col("id").asc()], "rank"))
    edges = _cut(rows.filter(F.col(id_col).isNotNull() & F.col(name_col).isNotNull())
                 .select(F.col(id_col).alias("id"), F.col(name_col).alias("name")).distinct()
                 .join(ranked, "id").select("rank", "name"))
    labels = _cut(ranked.select("rank", F.col("rank").alias("label")))
    while True:
        name_label = edges.join(labels, "rank").groupBy("name").agg(F.min("label").alias("nl"))
        id_best = edges.join(name_label, "name").groupBy("rank").agg(F.min("nl").alias("best"))
        new = _cut(labels.join(id_best, "rank", "left")
                   .select("rank", F.least(F.col("label"), F.coalesce(F.col("best"), F.col("label"))).alias("label")))
        changed = (new.join(labels.withColumnRenamed("label", "old"), "rank")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels.unpersist()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    names = ranked.select(F.col("rank").alias("label"), F.col("id").alias("cluster_id"))
    return (labels.join(sizes, "label").join(names, "label").join(ranked, "rank")
            .select(F.col("id").alias(id_col), "cluster_id", "cluster_size"))
