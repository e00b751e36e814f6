"""Accept or reject URLs by rules, and by character language models where no rule fits.

A rule names a host with its subdomains and a path prefix. URLs that a rule decides train two
smoothed variable-order Markov models over characters, one of accepted and one of rejected URLs.
Any other URL is judged by the difference of its log-likelihoods under the two models, divided
by its length, against a threshold calibrated on ruled URLs that the models have not seen.

Everything runs as DataFrame expressions. Distinct URL texts are counted first, so a text that a
third of all rows repeat is handled once, and all tables of the models are keyed by short
character strings, whose number is bounded by the alphabet.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.session import new_work_dir

#: Characters of context of the longest model order.
CONTEXT = 4
#: Of the ruled URL texts, one in this many calibrates the threshold and trains no model.
HOLD_OUT = 5
_START, _END = "\u0002", "\u0003"


@dataclass(frozen=True)
class UrlRule:
    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as struct<rule string, allow boolean>; NULL if none does."""
    found = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


def _grams(text: Column) -> Column:
    """Every character with its context, the start padded and the end marked."""
    padded = F.concat(F.lit(_START * CONTEXT), text, F.lit(_END))
    return F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda i: F.substring(padded, i, F.lit(CONTEXT + 1)))


def context_counts(texts: DataFrame) -> DataFrame:
    """Counts of every context of 0 to CONTEXT characters in ``texts`` (text, allow).

    One row per context: per class the characters seen after it (``n``), how many different ones
    (``kinds``), and the count of each (``next``).
    """
    grams = texts.select("allow", F.explode(_grams(F.col("text"))).alias("gram")).groupBy("gram").agg(
        F.count_if("allow").alias("good"), F.count_if(~F.col("allow")).alias("bad"))
    orders = F.explode(F.sequence(F.lit(0), F.lit(CONTEXT))).alias("k")
    suffixes = grams.select("*", orders).groupBy(F.expr(f"substring(gram, {CONTEXT} + 1 - k, k)").alias("context"), F.substring("gram", CONTEXT + 1, 1).alias("c")).agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    return suffixes.groupBy("context").agg(
        F.sum("good").alias("good_n"), F.count_if(F.col("good") > 0).alias("good_kinds"),
        F.sum("bad").alias("bad_n"), F.count_if(F.col("bad") > 0).alias("bad_kinds"),
        F.map_from_entries(F.collect_list(F.struct("c", F.struct("good", "bad")))).alias("next"))


def _probability(levels: Column, kind: str, alphabet: int) -> Column:
    """Mix the orders from the shortest context up: a context seen often, with few different
    characters after it, weighs more (Witten-Bell smoothing)."""
    return F.aggregate(
        levels, F.lit(1.0 / alphabet),
        lambda p, x: F.when(x[f"{kind}_n"] > 0, (x[kind] + x[f"{kind}_kinds"] * p) / (x[f"{kind}_n"] + x[f"{kind}_kinds"])).otherwise(p))


def text_scores(texts: DataFrame, contexts: DataFrame, alphabet: int = 256) -> DataFrame:
    """Length-normalised log-likelihood difference (accepted minus rejected) of distinct ``text``."""
    used = texts.select("text", F.explode(_grams(F.col("text"))).alias("gram"))
    orders = F.explode(F.sequence(F.lit(0), F.lit(CONTEXT))).alias("k")
    parts = used.select("gram").distinct().select("gram", orders).withColumn("context", F.expr(f"substring(gram, {CONTEXT} + 1 - k, k)"))
    seen = F.col("next")[F.substring("gram", CONTEXT + 1, 1)]
    count = lambda kind: F.coalesce(seen[kind], F.lit(0)).cast("double").alias(kind)
    level = F.struct("k", count("good"), count("bad"), "good_n", "good_kinds", "bad_n", "bad_kinds")
    levels = parts.join(contexts, "context").groupBy("gram").agg(F.sort_array(F.collect_list(level)).alias("levels"))
    gains = levels.select("gram", (F.log(_probability(F.col("levels"), "good", alphabet)) - F.log(_probability(F.col("levels"), "bad", alphabet))).alias("gain"))
    return used.join(gains, "gram").groupBy("text").agg((F.sum("gain") / F.count(F.lit(1))).alias("score"))


def _threshold(scored: DataFrame) -> float:
    """The middle between the mean scores of held-out accepted and rejected texts."""
    means = scored.where("allow IS NOT NULL AND held_out").groupBy("allow").agg(F.avg("score").alias("mean")).collect()
    return sum(r["mean"] for r in means) / 2 if len(means) == 2 else 0.0


def judge_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url") -> DataFrame:
    """Add host, path, rule, score and verdict (``allow`` or ``block``) to every row.

    Existing columns of these names are replaced. ``score`` is the models' difference (higher:
    more like accepted URLs) and NULL where a rule decides. The models read the whole URL, with
    its query string. A NULL url, or one without ``://``, has an empty host and path, which no rule
    fits; the models judge its text (empty for NULL) like any other. If the rules
    accept or reject no URL at all, one model is missing and every URL without a rule is allowed.
    """
    spark = pages.sparkSession
    host, path = url_host(F.col(url)), url_path(F.col(url))
    judged = pages.withColumns({"host": host, "path": path}).withColumn("__rule", fitting_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("__text", F.lower(F.coalesce(F.col(url).cast("string"), F.lit(""))))
    texts = judged.groupBy(F.col("__text").alias("text")).agg(F.max("__rule.allow").alias("allow"))
    texts = texts.withColumn("held_out", F.pmod(F.xxhash64("text"), F.lit(HOLD_OUT)) == 0)

    folder = new_work_dir(spark, "url-filter")
    context_counts(texts.where("allow IS NOT NULL AND NOT held_out")).write.parquet(f"{folder}/contexts")
    contexts = spark.read.parquet(f"{folder}/contexts")
    both = contexts.where("context = '' AND good_n > 0 AND bad_n > 0").count() > 0
    if both:
        texts.join(text_scores(texts, contexts), "text").write.parquet(f"{folder}/scores")
        scores = spark.read.parquet(f"{folder}/scores")
        limit = _threshold(scores)
        judged = judged.join(scores.select(F.col("text").alias("__text"), F.col("score").alias("__score")), "__text", "left")
    else:
        limit, judged = 0.0, judged.withColumn("__score", F.lit(None).cast("double"))
    free = F.col("__rule").isNull()
    allow = F.coalesce(F.col("__rule.allow"), F.col("__score") >= limit, F.lit(True))
    return judged.withColumns({
        "rule": F.col("__rule.rule"), "score": F.when(free, F.col("__score")), "verdict": F.when(allow, "allow").otherwise("block"),
    }).drop("__rule", "__text", "__score")
