"""URL filter: rules first, character language models for the rest.

A rule allows or blocks a host with all its subdomains, from a path prefix on; the longest
fitting rule decides.  URLs that a rule allows or blocks also teach two smoothed
variable-order Markov models, one of accepted and one of rejected URLs.  A URL without a rule
is judged by the difference of its log-likelihoods under the two models, per character,
against a threshold calibrated on ruled URLs that were kept out of the counts.

Everything is DataFrame work: the models are tables of counted character strings, joined to
the distinct strings of the URLs to be judged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.common import maybe_broadcast, stored

MAX_BROADCAST_ROWS = 300_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return host, path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule, as ``host/path``, that fits, and its verdict; both null without one."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        own, _, prefix = text.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith("/" + prefix)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _strings(url: Column, order: int, length: int) -> Column:
    """The strings of ``length`` characters that end at each character of a URL.  Marks stand
    before its start and at its end."""
    text = F.concat(F.lit("\x02" * order), url, F.lit("\x03"))
    return F.transform(F.sequence(F.lit(order + 1), F.length(text)),
                       lambda i: F.substring(text, i - length + 1, F.lit(length)))


def count_strings(urls: DataFrame, order: int) -> DataFrame:
    """The Markov models: for each string of up to ``order`` + 1 characters in ``urls`` (url,
    verdict) how often accepted and rejected URLs hold it (good, bad) and how often they hold
    anything after the same context (good_context, bad_context)."""
    every = F.concat(*[_strings(F.col("url"), order, k) for k in range(1, order + 2)])
    counts = stored(urls.select("verdict", F.explode(every).alias("string")).groupBy("string").agg(
        F.count(F.when(F.col("verdict") == "allow", 1)).alias("good"),
        F.count(F.when(F.col("verdict") == "block", 1)).alias("bad")), "url_strings")
    context = F.expr("left(string, length(string) - 1)")
    contexts = counts.groupBy(context.alias("context")).agg(
        F.sum("good").alias("good_context"), F.sum("bad").alias("bad_context"))
    return counts.withColumn("context", context).join(
        maybe_broadcast(contexts, MAX_BROADCAST_ROWS), "context").drop("context")


def log_ratios(strings: DataFrame, model: DataFrame, order: int, weight: float = 2.0) -> DataFrame:
    """Log-likelihood difference (accepted minus rejected) of the last character of each string.

    A character's probability starts uniform and is refined by ever longer contexts; a context
    seen n times counts n against ``weight`` for the shorter one, so that the order in effect
    follows the evidence."""
    ends = strings.select(F.col("string").alias("whole"), F.explode(F.sequence(F.lit(1), F.lit(order + 1))).alias("size"))
    ends = ends.withColumn("string", F.expr("right(whole, size)"))
    # A string that was never seen still has a context that may have been: both are looked up.
    contexts = (model.groupBy(F.expr("left(string, length(string) - 1)").alias("context"))
                .agg(F.first("good_context").alias("good_context"), F.first("bad_context").alias("bad_context")))
    found = (ends.join(maybe_broadcast(model.select("string", "good", "bad"), MAX_BROADCAST_ROWS), "string", "left")
             .withColumn("context", F.expr("left(string, size - 1)"))
             .join(maybe_broadcast(contexts, MAX_BROADCAST_ROWS), "context", "left"))
    steps = found.groupBy("whole").agg(F.array_sort(F.collect_list(F.struct(
        "size", *[F.coalesce(c, F.lit(0)).cast("double").alias(c)
                  for c in ("good", "good_context", "bad", "bad_context")]))).alias("steps"))

    def chance(side: str) -> Column:
        return F.aggregate("steps", F.lit(1 / 256), lambda p, s: (s[side] + weight * p) / (s[side + "_context"] + weight))

    return steps.select(F.col("whole").alias("string"), (F.log(chance("good")) - F.log(chance("bad"))).alias("ratio"))


def best_threshold(scored: DataFrame) -> DataFrame:
    """One row, ``threshold``: the cut of ``ratio`` (in hundredths) with the least sum of the
    shares of accepted URLs below and of rejected URLs above; 0 if there are none."""
    bins = scored.groupBy(F.floor(F.col("ratio") * 100).alias("bin")).agg(
        F.count(F.when(F.col("verdict") == "allow", 1)).alias("good"),
        F.count(F.when(F.col("verdict") == "block", 1)).alias("bad"))
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()

    def share(side: str) -> Column:
        return F.coalesce(F.sum(side).over(below), F.lit(0)) / F.greatest(F.sum(side).over(every), F.lit(1))

    cuts = bins.select("bin", (share("good") - share("bad")).alias("error"))
    best = F.min(F.struct("error", F.abs("bin").alias("size"), "bin"))["bin"]
    return cuts.agg(F.coalesce(best / 100.0, F.lit(0.0)).alias("threshold"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], order: int = 4) -> DataFrame:
    """Add host, path, rule, verdict, ratio and threshold to every row of ``pages`` (column url).

    ``rules`` are pairs like ("example.org/en/", "allow").  ``verdict`` is the rule's, or else
    ``allow`` if ``ratio`` reaches the threshold; ``ratio`` is null where a rule decides.  Null and
    empty URLs are judged as a URL without characters.  If no URL has a rule, every ratio is 0 and
    all are allowed.  Columns of ``pages`` with the new names are replaced.
    """
    new = ("host", "path", "rule", "verdict", "ratio", "threshold")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in new]
    host, path = url_parts(F.col("url"))
    judged = pages.select(*kept, host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = judged.select("*", rule.alias("rule"), verdict.alias("verdict"))
    urls = judged.select(F.coalesce("url", F.lit("")).alias("url"), "verdict").groupBy("url", "verdict").agg(
        F.count("*").alias("rows"))
    checking = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    model = stored(count_strings(urls.where(F.col("verdict").isNotNull() & ~checking), order), "url_model")
    asked = urls.where(F.col("verdict").isNull() | checking).select(
        "url", "verdict", F.explode(_strings(F.col("url"), order, order + 1)).alias("string"))
    ratios = stored(log_ratios(asked.select("string").distinct(), model, order), "url_ratios")
    scored = stored(asked.join(maybe_broadcast(ratios, MAX_BROADCAST_ROWS), "string")
                    .groupBy("url", "verdict").agg(F.avg("ratio").alias("ratio")), "url_scores")
    cut = best_threshold(scored.where(F.col("verdict").isNotNull())).first()["threshold"]
    unruled = scored.where(F.col("verdict").isNull()).select(F.col("url").alias("__url"), F.col("ratio"))
    own = F.coalesce("url", F.lit("")) == F.col("__url")
    return (judged.join(unruled, own & F.col("rule").isNull(), "left").drop("__url")
            .withColumn("threshold", F.lit(cut))
            .withColumn("verdict", F.coalesce("verdict", F.when(F.col("ratio") >= cut, "allow").otherwise("block"))))
