"""Repair of defects that can be corrected from the feed itself, with a log of every changed value.

A value is changed only if a quality rule flags it and something in the feed
says what it should be: its own text (a lost leading zero, another date layout),
or what most other lines say about the same order, town, state or customer
name. Everything else stays as delivered.

What the lines say is counted in one pass. Each line states facts of the form
(basis, key, value), such as ("order", order ID, order date); a value is agreed
on for a key if more than half of the lines that state one state it. Counts
combine on every task before the shuffle, so a town or name that
many lines share costs one row per task and value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.parse import matches_zip, parse_date, parse_number
from feedmart.operators.rules import RULES_BY_NAME, with_rule_context

COUNTRY = "United States"
COUNTRY_SPELLING = r"(?i)^\s*(u\.?\s?s\.?(\s?a\.?)?|(the )?united states( of america)?)\s*$"

OWN_TEXT = "own text"


def _key(*parts: Column) -> Column:
    """A composite key as an array; NULL if any part is."""
    return F.when(~F.greatest(*[p.isNull() for p in parts], F.lit(False)), F.array(*parts))


def _plain(text: str) -> Column:
    return F.lower(F.trim(text))


def _order_date() -> Column:
    return parse_date("order_date").cast("string")


def _zip5(code: Column) -> Column:
    return F.substring(code, 1, 5)


def _discount(value: Column) -> Column:
    return F.round(value, 6).cast("string")


def _likely_code() -> Column:
    """The postal code with letters that look like digits replaced and a lost leading zero restored."""
    code = F.translate(F.trim("postal_code"), "OoIlSB", "001158")
    whole = F.when(code.rlike(r"^[0-9]{4}(-[0-9]{4})?$"), F.concat(F.lit("0"), code)).otherwise(code)
    return F.when(matches_zip(whole) & ~whole.startswith("00000"), whole)


def agreed_values(rows: DataFrame) -> DataFrame:
    """(basis, key, value, support): the value that more than half of the lines stating one give for a key."""
    town = (_plain("city"), _plain("state"))
    code = F.when(matches_zip("postal_code"), _zip5(F.col("postal_code")))
    country = F.when(F.col("country").rlike(COUNTRY_SPELLING), COUNTRY).otherwise(F.trim("country"))
    discount = parse_number("discount")
    facts = [
        ("order", _key(F.col("order_id")), _order_date()),
        ("town", _key(*town), code),
        ("code in town", _key(*town, code), code),
        ("state", _key(_plain("state")), country),
        ("customer name", _key(_plain("customer_name")), F.col("customer_id")),
        ("usual discount", _key(_discount(discount)), F.when(discount.between(0, 1), _discount(discount))),
    ]
    stated = F.array(*[F.struct(F.lit(b).alias("basis"), k.alias("key"), v.alias("value")) for b, k, v in facts])
    counts = (rows.select(F.explode(stated).alias("f")).select("f.*").filter("key is not null and value is not null")
              .groupBy("basis", "key", "value").agg(F.count(F.lit(1)).alias("n")))
    return (counts.groupBy("basis", "key").agg(F.max(F.struct("n", "value")).alias("most"), F.sum("n").alias("total"))
            .filter(F.col("most.n") * 2 > F.col("total"))
            .select("basis", "key", F.col("most.value").alias("value"), F.col("most.n").alias("support")))


def _proposals() -> list[tuple[str, str, list[tuple[str, Column]]]]:
    """(rule, column, sources in order of trust) for each repairable value.

    A source is a basis and the key to look up there; for `OWN_TEXT` it is the new value itself.
    """
    town, discount = (_plain("city"), _plain("state")), F.abs(parse_number("discount"))
    code = _likely_code()
    compact = F.when(F.trim("order_date").rlike(r"^[0-9]{8}$"), F.try_to_date(F.trim("order_date"), "yyyyMMdd")).cast("string")
    return [
        ("invalid_order_dates", "order_date", [(OWN_TEXT, compact), ("order", _key(F.col("order_id")))]),
        ("negative_sales", "sales", [
            (OWN_TEXT, F.when(parse_number("quantity") > 0, F.regexp_replace(F.trim("sales"), "^-", "")))]),
        ("discount_out_of_range", "discount", [
            ("usual discount", _key(_discount(discount / by))) for by in (1, 100, 10)]),
        ("invalid_postal_codes", "postal_code", [
            ("code in town", _key(*town, _zip5(code))), ("town", _key(*town)), (OWN_TEXT, code)]),
        ("inconsistent_country_names", "country", [
            (OWN_TEXT, F.when(F.col("country").rlike(COUNTRY_SPELLING), COUNTRY)), ("state", _key(_plain("state")))]),
        ("inconsistent_customer_ids", "customer_id", [("customer name", _key(_plain("customer_name")))]),
    ]


def repairs(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """The changes that mend flagged values of feed rows, one row for each value.

    Columns: file_name, row_pos, column_name, old_value, new_value,
    inconsistency_type, basis (what the new value rests on) and support (how many
    lines state it there; NULL for the value's own text).

    - Order dates: the date written without dashes, else the one of the order's other lines.
    - Negative sales with a positive quantity lose their sign; others are returns and stay.
    - Discounts: the first of value, hundredth and tenth, without sign, that other lines give.
    - Postal codes: look-alike letters and lost zeros mended if the town has such a code,
      else the town's usual code; the mended text alone counts only where the town has none.
    - Countries: known spellings, else the usual country of the state, if it is the expected one.
    - Customer IDs: names with several IDs in a file get the one that most lines of the feed give.

    Lines with neither sales nor quantity hold nothing to restore them from and stay.
    A column that a file lacks is no defect. Copies of a row under the same position share their entries.
    """
    ctx = with_rule_context(rows, headers)
    defects = []
    for rule, column, sources in _proposals():
        looked_up = F.array(*[F.struct(
            F.lit(rank).alias("rank"), F.lit(basis).alias("basis"),
            (F.lit(None).cast("array<string>") if basis == OWN_TEXT else source).alias("key"),
            (source if basis == OWN_TEXT else F.lit(None).cast("string")).alias("own")) for rank, (basis, source) in enumerate(sources)])
        defects.append(F.when(RULES_BY_NAME[rule].fires(), F.struct(
            F.lit(RULES_BY_NAME[rule].label).alias("inconsistency_type"), F.lit(column).alias("column_name"),
            F.col(column).alias("old_value"), looked_up.alias("sources"))))
    asked = (ctx.select("file_name", "row_pos", F.explode(F.array_compact(F.array(*defects))).alias("d"))
             .select("file_name", "row_pos", "d.*").withColumn("s", F.explode("sources"))
             .select("file_name", "row_pos", "inconsistency_type", "column_name", "old_value", "s.*")
             .filter("key is not null or own is not null"))
    found = (asked.join(agreed_values(rows), ["basis", "key"], "left")
             .withColumn("new_value", F.coalesce("own", "value")).filter("new_value is not null")
             .filter((F.col("column_name") != "country") | (F.col("new_value") == COUNTRY)))
    best = found.groupBy("file_name", "row_pos", "column_name").agg(
        F.min(F.struct("rank", "inconsistency_type", "old_value", "new_value", "basis", "support")).alias("b"))
    return (best.filter(~F.col("b.old_value").eqNullSafe(F.col("b.new_value")))
            .select("file_name", "row_pos", "column_name", "b.old_value", "b.new_value", "b.inconsistency_type", "b.basis", "b.support"))


def _with_values(rows: DataFrame, log: DataFrame, side: str) -> DataFrame:
    changes = log.groupBy("file_name", "row_pos").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", side))).alias("__changes"))
    columns = [c for c in rows.columns if c not in ("file_name", "row_pos")]
    changed = {c: F.when(F.map_contains_key("__changes", F.lit(c)), F.element_at("__changes", F.lit(c))).otherwise(F.col(c))
               for c in columns if dict(rows.dtypes)[c] == "string"}
    return rows.join(changes, ["file_name", "row_pos"], "left").withColumns(changed).select(*rows.columns)


def repaired(rows: DataFrame, log: DataFrame) -> DataFrame:
    """The rows with the new values of a repair log."""
    return _with_values(rows, log, "new_value")


def undone(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Repaired rows with the old values of the log again; a part of the log takes back that part."""
    return _with_values(rows, log, "old_value")
