"""Quality report tables built from the rule findings.

- summary: one row per rule that fired, with description, suggested handling
  and the number of flagged rows summed over files;
- examples: the first two flagged rows per (rule, file), all feed columns;
- detail: every flagged row by rule, file and position;
- per-file counts: rows and flagged rows per (file, rule) that applies.

Every table is a distributed aggregate or filter over the findings; nothing is
collected to the driver. The rule catalogue is a literal table of ten rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.operators.rules import (
    MISSING_COLUMNS, MISSING_DESCRIPTION, MISSING_SUGGESTION, ROW_RULES, RULES_BY_NAME,
    missing_required_columns, row_findings, with_header, with_rule_context,
)
from feedmart.schema import FEED_COLS


def rule_catalog(spark: SparkSession) -> DataFrame:
    """(inconsistency_type, description, suggestion, rule_order) for all ten rules."""
    rows = [(MISSING_COLUMNS, MISSING_DESCRIPTION, MISSING_SUGGESTION, 0)]
    rows += [(r.label, r.description, r.suggestion, i + 1) for i, r in enumerate(ROW_RULES)]
    return spark.createDataFrame(
        rows, "inconsistency_type string, description string, suggestion string, rule_order int")


def rule_summary(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per rule with findings; row_count sums flagged rows over files.

    Missing Columns counts every row of each file whose header lacks a required
    column, and is left out when that sum is zero.
    """
    spark = rows.sparkSession
    ctx = with_rule_context(rows, headers)
    per_rule = (row_findings(ctx).groupBy("inconsistency_type")
                .agg(F.count(F.lit(1)).alias("row_count")))
    missing = (missing_required_columns(rows, headers)
               .agg(F.sum("row_count").alias("row_count"))
               .select(F.lit(MISSING_COLUMNS).alias("inconsistency_type"),
                       F.col("row_count").cast("bigint").alias("row_count"))
               .filter(F.col("row_count") > 0))
    counts = missing.unionByName(per_rule)
    return (counts.join(F.broadcast(rule_catalog(spark)), "inconsistency_type")
            .select("inconsistency_type", "description", "suggestion", "row_count"))


def _first_two(df: DataFrame, keys: list[str], n: int = 2) -> DataFrame:
    # row_number() <= n is planned as a per-group limit before the shuffle.
    w = Window.partitionBy(*keys).orderBy(F.col("row_pos"))
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n).drop("__rn")


def rule_examples(rows: DataFrame, headers: DataFrame, n: int = 2) -> DataFrame:
    """First `n` flagged rows per (rule, file), with the 21 feed columns as delivered.

    For Missing Columns, the file's first `n` rows. The examples' positions are
    found first, a few per file, and only the rows there are then taken whole.
    """
    group, place = ["inconsistency_type", "file_name"], ["file_name", "row_pos"]
    conflict = [RULES_BY_NAME["inconsistent_customer_ids"]]
    found = [row_findings(with_header(rows, headers), [r for r in ROW_RULES if r not in conflict]),
             row_findings(with_rule_context(rows.select(*place, "customer_id", "customer_name"), headers), conflict)]
    first, second = (_first_two(f.select(*group, "row_pos"), group, n).select(*place) for f in found)
    places = first.unionByName(second).distinct().toDF("__file", "__pos")
    chosen = rows.join(F.broadcast(places), F.col("file_name").eqNullSafe(F.col("__file")) & F.col("row_pos").eqNullSafe(F.col("__pos")), "left_semi")
    flagged = (_first_two(row_findings(with_rule_context(chosen, headers, feed=rows)), group, n)
               .select("inconsistency_type", *place, *FEED_COLS))
    files = missing_required_columns(rows, headers).select("file_name")
    first_rows = _first_two(rows.join(F.broadcast(files), "file_name", "left_semi"), ["file_name"], n) \
        .select(F.lit(MISSING_COLUMNS).alias("inconsistency_type"), "file_name", "row_pos", *FEED_COLS)
    return first_rows.unionByName(flagged)


def rule_detail(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Every finding by (rule, file, row_pos) with a description.

    Missing Columns, a file-level rule, is listed under the file's first two
    row positions.
    """
    spark = rows.sparkSession
    ctx = with_rule_context(rows, headers)
    per_row = row_findings(ctx).select("inconsistency_type", "file_name", "row_pos")
    missing = missing_required_columns(rows, headers)
    first_rows = (_first_two(rows.join(F.broadcast(missing.select("file_name")), "file_name", "left_semi")
                             .select("file_name", "row_pos"), ["file_name"])
                  .join(missing, "file_name")
                  .select(F.lit(MISSING_COLUMNS).alias("inconsistency_type"), "file_name", "row_pos",
                          F.concat(F.lit(MISSING_DESCRIPTION + ": "),
                                   F.array_join("missing_columns", ", ")).alias("description")))
    cat = F.broadcast(rule_catalog(spark).select("inconsistency_type", "description"))
    return first_rows.unionByName(per_row.join(cat, "inconsistency_type"))


def file_quality_counts(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Per (file, applicable row-level rule): the file's row count and its flagged count.

    One aggregation pass per file computes all nine counts at once; the result
    is then unpivoted to one row per rule that applies to the file.
    """
    ctx = with_rule_context(rows, headers)
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [F.count_if(r.fires()).alias(f"__n{i}") for i, r in enumerate(ROW_RULES)]
    # Counts only (fixed-width buffers, hash aggregation); the header joins back per file.
    per_file = (ctx.groupBy("file_name").agg(*aggs)
                .join(headers.select("file_name", F.col("columns").alias("__hdr")), "file_name", "left")
                .withColumn("__hdr", F.coalesce(F.col("__hdr"), F.array().cast("array<string>"))))
    entries = []
    for i, r in enumerate(ROW_RULES):
        ok = F.lit(True)
        for h in r.needs:
            ok = ok & F.array_contains(F.col("__hdr"), h)
        entries.append(F.when(ok, F.struct(F.lit(r.label).alias("inconsistency_type"),
                                           F.col(f"__n{i}").alias("flagged_count"))))
    return (per_file.select("file_name", "row_count",
                            F.explode(F.array_compact(F.array(*entries))).alias("__e"))
            .select("file_name", "__e.inconsistency_type", "row_count",
                    F.col("__e.flagged_count").cast("bigint").alias("flagged_count")))


def customer_id_conflicts(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Per file, customer names with two or more distinct customer IDs, and the IDs.

    Distinct (file, name, id) triples are formed first, so only distinct IDs
    travel to the per-name group.
    """
    ctx = with_rule_context(rows, headers)
    need = ROW_RULES[[r.name for r in ROW_RULES].index("inconsistent_customer_ids")]
    triples = (ctx.filter(need.applies() & F.col("customer_name").isNotNull()
                          & F.col("customer_id").isNotNull())
               .select("file_name", "customer_name", "customer_id").distinct())
    return (triples.groupBy("file_name", "customer_name")
            .agg(F.count(F.lit(1)).alias("id_count"),
                 F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
            .filter(F.col("id_count") > 1))


def customer_id_conflicts_all_files(rows: DataFrame) -> DataFrame:
    """Customer names carrying two or more customer IDs anywhere in the feed."""
    per = (rows.filter(F.col("customer_name").isNotNull() & F.col("customer_id").isNotNull())
           .groupBy("customer_name", "customer_id", "file_name")
           .agg(F.count(F.lit(1)).alias("__n")))
    return (per.groupBy("customer_name")
            .agg(F.count_distinct("customer_id").alias("id_count"),
                 F.count_distinct("file_name").alias("file_count"),
                 F.sum("__n").alias("row_count"))
            .filter(F.col("id_count") > 1))
