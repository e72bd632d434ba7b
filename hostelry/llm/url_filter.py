"""URL filtering by rules and, where no rule fits, by a character model ratio.

The URLs that rules accept and reject train two variable-order Markov models
over characters.  A URL without a rule is scored by the mean log ratio of the
two models per character, and the threshold is calibrated on a fifth of the
ruled URLs that training leaves out.  All of it is built-in SQL functions;
the models are tables of short character runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostelry.llm.text import lower_ascii
from hostelry.session import materialize

ALLOW, BLOCK = "allow", "block"
ORDER = 4
#: Weight of the next shorter context against the counts of a longer one.
BACKOFF = 4.0
#: Probability of any character before anything is known.
FLOOR = 1 / 64

#: Fewer addresses of a class than this are too few to calibrate on.
FEW = 30

def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty without ``://``."""
    rest = F.substring_index(url, "://", 1)
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.length(rest) + 4)).otherwise("")
    rest = F.coalesce(F.split(rest, "[?#]", 2)[0], F.lit(""))
    host = F.split(rest, "/", 2)[0]
    return lower_ascii(host), F.substr(rest, F.length(host) + 1)


def ruled(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule such as ``example.com/en/`` fits its host and all subdomains where
    the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(slash + rule_path))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` for every row.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.  Where
    a rule fits it gives the verdict and ``score`` is null.  Otherwise a URL is
    allowed if its score reaches the threshold; when the rules accept or
    reject nothing, there is nothing to compare and every such URL is allowed.
    A null URL has an empty host and path and is judged like any other.
    """
    host, path = host_and_path(F.col("url"))
    parted = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parted.withColumn("found", ruled(F.col("host"), F.col("path"), rules))

    fold = F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0
    addresses = materialize(judged.select("host", "path", "found.verdict", fold.alias("calibrates")).distinct()
                            .withColumn("run", F.explode(_runs(F.concat("host", "path")))), "address-runs")
    known = addresses.where("verdict is not null").groupBy("verdict").agg(
        F.count_distinct(F.when(F.col("calibrates"), F.struct("host", "path"))).alias("n")).collect()
    few = min((row.n for row in known), default=0) < FEW
    if few:  # all ruled addresses train, and the threshold is where both classes are equally likely
        addresses = addresses.withColumn("calibrates", F.lit(False))
    ratios = materialize(_log_ratios(addresses), "run-ratios")
    scores = materialize(addresses.where("verdict is null or calibrates").join(ratios, "run")
                         .groupBy("host", "path", "verdict").agg(F.avg("ratio").alias("score")), "address-scores")
    threshold = _threshold(scores) if not few else 0.0 if len(known) == 2 else None

    open_scores = scores.where("verdict is null").select("host", "path", "score")
    by_model = F.when(F.col("score") >= threshold, ALLOW).otherwise(BLOCK) if threshold is not None else F.lit(ALLOW)
    return (judged.where("found is null").join(open_scores, ["host", "path"], "left")
            .select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), by_model.alias("verdict"), "score")
            .union(judged.where("found is not null")
                   .select("page_id", "host", "path", "found.rule", "found.verdict", F.lit(None).cast("double"))))


def _runs(address: Column) -> Column:
    """Each character with the ORDER characters before it; digits count as one character."""
    padded = F.concat(F.lit("^" * ORDER), F.regexp_replace(F.lower(address), r"\d", "0"), F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(padded) - ORDER), lambda i: F.substr(padded, i, F.lit(ORDER + 1)))


def _log_ratios(addresses: DataFrame) -> DataFrame:
    """``(run, ratio)``: log of accepted over rejected probability of a run's last character."""
    def votes(verdict):
        return F.count_if((F.col("verdict") == verdict) & ~F.col("calibrates"))

    runs = materialize(addresses.groupBy("run").agg(votes(ALLOW).alias("a"), votes(BLOCK).alias("b")), "runs")
    parts = runs.select("run", "a", "b", F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("k")).select(
        "run", "k", "a", "b", F.substr("run", ORDER + 1 - F.col("k"), F.col("k")).alias("context"),
        F.substr("run", F.lit(ORDER + 1)).alias("next"))
    seen = parts.groupBy("context", "next").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    after = parts.groupBy("context").agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b"))
    orders = F.sort_array(F.collect_list(F.struct("k", "a", "b", "all_a", "all_b")))

    def probability(n, total):
        return F.aggregate("orders", F.lit(FLOOR).cast("double"),
                           lambda p, x: (x[n] + BACKOFF * p) / (x[total] + BACKOFF))

    return (parts.select("run", "k", "context", "next").join(seen, ["context", "next"]).join(after, "context")
            .groupBy("run").agg(orders.alias("orders"))
            .select("run", F.log(probability("a", "all_a") / probability("b", "all_b")).alias("ratio")))


def _threshold(scores: DataFrame) -> float | None:
    """The score that lies equally many standard deviations from either class's mean."""
    found = {r["verdict"]: r for r in scores.where("verdict is not null").groupBy("verdict")
             .agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    if ALLOW not in found or BLOCK not in found:
        return None
    a, b = found[ALLOW], found[BLOCK]
    spread = a["spread"] + b["spread"]
    return (a["mean"] * b["spread"] + b["mean"] * a["spread"]) / spread if spread else (a["mean"] + b["mean"]) / 2
