"""URL filter: rules first, then character language models of accepted and rejected URLs.

Everything runs as DataFrame expressions.  The models see every character of a
URL as it is, each with up to five characters before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from munitab.session import checkpointing

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Characters of a sequence: one that is predicted and those before it.
ORDER = 6
# Chance of a character that no training URL has, the same for both models.
UNSEEN = 1 / 256
# One in so many labelled URLs sets the threshold instead of training the models.
HELD_OUT = 4
# Weight of the shorter context's estimate, as a number of observations.
PRIOR = 4.0
# Verdict and rule: a host suffix with a path prefix.
EXAMPLE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://`` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``; else null."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + prefix)
        found.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*found)


def _sequences(urls: DataFrame) -> DataFrame:
    """Every URL's character sequences: one row for each character with those before it."""
    # The sign 0x02, which no URL holds, stands for the start.
    padded = F.concat(F.lit("\x02" * (ORDER - 1)), "url")
    return (urls.where("length(url) > 0").withColumn("signs", padded)
            .withColumn("at", F.explode(F.sequence(F.lit(1), F.length("url"))))
            .withColumn("sequence", F.expr(f"substring(signs, at, {ORDER})")).drop("signs", "at"))


def log_ratios(labelled: DataFrame) -> DataFrame:
    """(sequence, ratio): log-likelihood difference of each sequence's last character.

    ``labelled`` has url and accepted (true, false, or null: only its sequences
    are needed).  The probability of a character after a context mixes its
    relative frequency there with the estimate for the context one shorter, down
    to the uniform distribution, so the longest context seen often enough decides.
    """
    counted = (_sequences(labelled).groupBy("sequence")
               .agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
               .checkpoint())
    sides = ("yes", "no")
    shorter = None
    for length in range(1, ORDER + 1):
        level = (counted.groupBy(F.expr(f"right(sequence, {length})").alias("key"))
                 .agg(*(F.sum(s).alias(s) for s in sides))
                 .withColumn("context", F.expr(f"left(key, {length - 1})")))
        totals = level.groupBy("context").agg(*(F.sum(s).alias(f"{s}_all") for s in sides))
        level = level.join(totals, "context")
        if shorter is None:
            level = level.withColumns({f"{s}_less": F.lit(UNSEEN) for s in sides})
        else:
            level = level.withColumn("suffix", F.expr(f"right(key, {length - 1})")).join(shorter, "suffix")
        chances = {s: (F.col(s) + PRIOR * F.col(f"{s}_less")) / (F.col(f"{s}_all") + PRIOR) for s in sides}
        shorter = level.select(F.col("key").alias("suffix"),
                               *(chances[s].alias(f"{s}_less") for s in sides))
    return shorter.select(F.col("suffix").alias("sequence"),
                          F.log(F.col("yes_less") / F.col("no_less")).alias("ratio"))


def score_urls(labelled: DataFrame) -> DataFrame:
    """(url, accepted, held_out, score): mean log-likelihood difference per character.

    Held-out URLs do not train the models.  Spark splits the sequences that every
    URL has, such as those of ``https``, over several tasks.
    """
    labelled = labelled.withColumn("held_out", F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0)
    ratios = log_ratios(labelled.select("url", F.when(~F.col("held_out"), F.col("accepted")).alias("accepted")))
    scored = (_sequences(labelled.select("url")).join(ratios, "sequence")
              .groupBy("url").agg(F.avg("ratio").alias("score")))
    return labelled.join(scored, "url", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))


def best_threshold(scored: DataFrame) -> float:
    """The score that splits accepted from rejected URLs with the fewest errors per class.

    Scores are counted in steps of 0.01, so the table searched is small.  The
    threshold lies midway between the steps it parts.  Without URLs of both
    classes it is 0.
    """
    steps = (scored.where("accepted is not null").groupBy(F.floor(F.col("score") * 100).alias("step"))
             .agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")))
    below = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    middle = (F.col("step") + F.coalesce(F.lag("step").over(Window.orderBy("step")) + 1, "step")) / 2
    shares = ((F.coalesce(F.sum(s).over(below), F.lit(0)) / F.sum(s).over(whole)).alias(s) for s in ("yes", "no"))
    best = (steps.select("step", middle.alias("middle"), *shares)
            .orderBy(F.col("yes") - F.col("no"), "step").first())
    return best["middle"] / 100 if best and best["yes"] is not None and best["no"] is not None else 0.0


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every page's url.

    URLs that a rule decides train the two models, but for one in four, which set
    the threshold.  The models decide the rest: ``allow`` from the threshold on.
    Null and empty URLs score 0.  Repeated URLs are scored once.
    """
    checkpointing(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    urls = (pages.select("url").where("url is not null").distinct()
            .withColumn("host", host).withColumn("path", path)
            .select("url", (found["verdict"] == "allow").alias("accepted")))
    scored = score_urls(urls).checkpoint()
    threshold = best_threshold(scored.where("held_out"))
    return (pages.select("page_id", "url").join(scored.select("url", "score"), "url", "left")
            .withColumn("host", host).withColumn("path", path).withColumn("found", found)
            .withColumn("score", F.coalesce("score", F.lit(0.0)))
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.when(F.col("score") >= threshold, "allow")
                               .otherwise("block")).alias("verdict"), "score"))


def judged_pages(spark: SparkSession, tables_dir: str,
                 rules: Sequence[tuple[str, str]] = EXAMPLE_RULES) -> DataFrame:
    """Verdicts for the whole pages table."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)
