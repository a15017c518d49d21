"""URL filter: rules first, then the ratio of two character models, all in DataFrame operations.

A rule allows or blocks a host, its subdomains and, if it names one, a path.
URLs that a rule settles are the examples from which two Markov models are
learned, one of accepted and one of rejected URLs. They read the whole URL, also
what follows `?` or `#`. Each predicts a character
from up to `ORDER` before it: the counts of the longest context are smoothed
with the next shorter one's prediction, in proportion to how many different
characters followed it. The score of a URL is the mean difference of the two
models' log probabilities. One in five examples is kept out of the counts to
find the score that separates accepted from rejected ones best.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.tables import stored

ORDER = 4
ALPHABET = 1_000
"""Characters without any context are expected as if there were so many."""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BEFORE, AFTER = "\x02", "\x03"
"""Stand before and after a URL; neither is allowed in one."""


class Rule(NamedTuple):
    """`action` is allow or block; it holds for `host`, all its subdomains, and paths that start with `path`."""

    action: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def by_rule(rules: list[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """Text and action of the longest rule that fits, else null; of equally long ones, that with the longer host."""
    ordered = sorted(rules, key=lambda r: (-len(r.text), -len(r.host), r))
    choose = lambda value: F.coalesce(*(F.when(r.fits(host, path), F.lit(value(r))) for r in ordered), F.lit(None).cast("string"))
    return choose(lambda r: r.text), choose(lambda r: r.action)


def _ratios(grams: DataFrame) -> DataFrame:
    """(gram, ratio): the log of how much likelier a gram's last character is after the others in accepted URLs.

    `grams` has the counts `allow` and `block` of each gram of `ORDER` + 1
    characters, zero where only URLs without a rule have it.
    """
    out = grams.select("gram", *(F.lit(1.0 / ALPHABET).alias(f"p_{c}") for c in ("allow", "block")))
    for size in range(1, ORDER + 2):
        tail = F.expr(f"right(gram, {size})")
        tails = grams.groupBy(tail.alias("tail")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        heads = tails.groupBy(F.expr(f"left(tail, {size - 1})").alias("head")).agg(*(
            f(c).alias(f"{name}_{c}") for c in ("allow", "block")
            for name, f in (("all", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0)))))
        out = out.withColumn("tail", tail).join(tails, "tail").withColumn("head", F.expr(f"left(tail, {size - 1})")).join(heads, "head")
        smoothed = {c: F.when(F.col(f"all_{c}") > 0, (F.col(c) + F.col(f"kinds_{c}") * F.col(f"p_{c}")) / (F.col(f"all_{c}") + F.col(f"kinds_{c}")))
                    .otherwise(F.col(f"p_{c}")) for c in ("allow", "block")}
        out = out.select("gram", *(p.alias(f"p_{c}") for c, p in smoothed.items()))
    return out.select("gram", F.log(F.col("p_allow") / F.col("p_block")).alias("ratio"))


def scores(urls: DataFrame) -> DataFrame:
    """(url, action, counted, score) of distinct `url` texts; `action` is null where no rule has settled it."""
    urls = urls.withColumn("counted", F.col("action").isNotNull() & (F.pmod(F.xxhash64("url"), F.lit(5)) != 0))
    padded = F.concat(F.lit(BEFORE * ORDER), "url", F.lit(AFTER))
    places = urls.select("*", F.explode(F.transform(F.sequence(F.lit(1), F.length("url") + 1), lambda k: F.substring(padded, k, F.lit(ORDER + 1)))).alias("gram"))
    grams = stored(places.groupBy("gram").agg(*(
        F.count_if(F.col("counted") & (F.col("action") == c)).alias(c) for c in ("allow", "block"))))
    return places.join(_ratios(grams), "gram").groupBy("url", "action", "counted").agg(F.avg("ratio").alias("score"))


def threshold(scored: DataFrame) -> float:
    """The score at and above which a URL is accepted, from examples that were not counted.

    Scores are rounded to hundredths, so a table of some hundred rows tells how
    many examples of either kind lie on each side. It is 0 if a kind has none.
    """
    held = (scored.filter("action is not null and not counted").groupBy(F.round(F.col("score") * 100).cast("int").alias("at"))
            .agg(F.count_if(F.col("action") == "allow").alias("allow"), F.count_if(F.col("action") == "block").alias("block"))
            .orderBy("at").collect())
    good, bad = sum(r.allow for r in held), sum(r.block for r in held)
    if not good or not bad:
        return 0.0
    best, cuts, below = -1.0, [], [0, 0]
    for k, row in enumerate(held):
        value = (good - below[0]) / good + below[1] / bad
        low = held[k - 1].at if k else row.at - 1
        if value > best:
            best, cuts = value, [(low + row.at) / 200]
        below[0] += row.allow
        below[1] += row.block
    return cuts[0]


def judged(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) of each row of `pages`.

    `score` is null where a rule decides. A URL without `://` has an empty host
    and path, and the models judge its text like any other; a null URL counts as
    an empty text. Repeated rows
    are judged each, but equal URLs are scored once. Without examples every
    URL is accepted.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), F.coalesce("url", F.lit("")).alias("url"))
    rule, action = by_rule(rules, F.col("host"), F.col("path"))
    rows = stored(rows.select("*", rule.alias("rule"), action.alias("action")))
    scored = stored(scores(rows.select("url", "action").distinct()))
    least = threshold(scored)
    open_urls = scored.filter("action is null").select("url", "score", F.when(F.col("score") >= least, "allow").otherwise("block").alias("verdict"))
    free = rows.filter("action is null").join(open_urls, "url")
    settled = rows.filter("action is not null").withColumn("score", F.lit(None).cast("double")).withColumn("verdict", F.col("action"))
    columns = ["page_id", "host", "path", "rule", "verdict", "score"]
    return settled.select(columns).unionByName(free.select(columns))
