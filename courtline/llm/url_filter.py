"""Allow or block page addresses by rules, and by language models elsewhere.

Rules name a host and the start of a path; the longest that fits decides.
The addresses that rules decide are also the examples for the rest: one
character model learns the allowed and one the blocked addresses.  A model
predicts each character from up to ``CONTEXT`` characters before it; counts
of a long context are smoothed with the next shorter one, so the effective
order varies with what was seen.  An address without a rule is allowed when
its mean log-likelihood ratio reaches a threshold calibrated on labelled
addresses that the models did not see.

Everything runs as DataFrame expressions.  Each distinct address is judged
once, however many pages repeat it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.storage import corpus_table, stored

RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
CONTEXT = 3
SMOOTHING = 4.0
CALIBRATION_FOLDS = 5
_ALPHABET = 256.0
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)\z", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return (F.translate(host, _UPPER, _UPPER.lower()),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct of the longest fitting rule's text and verdict; null without one."""
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in ordered]
    return F.coalesce(*fits)


def _grams(url: Column) -> Column:
    """Each character with the ``CONTEXT`` characters before it."""
    letters = F.split(F.concat(F.lit("\x02" * CONTEXT), url, F.lit("\x03")), "")
    return F.transform(F.sequence(F.lit(CONTEXT + 1), F.greatest(F.size(letters), F.lit(CONTEXT + 1))),
                       lambda i: F.concat(*[F.element_at(letters, (i - k).cast("int"))
                                            for k in range(CONTEXT, -1, -1)]))


def _gram_ratios(grams: DataFrame) -> DataFrame:
    """log P(character | context) under the allow model minus that under block.

    ``grams`` has one row for each distinct gram with its counts ``allow`` and
    ``block`` among the examples.
    """
    out, classes = grams, ("allow", "block")
    for length in range(1, CONTEXT + 2):
        tail = F.expr(f"right(gram, {length})")
        seen = grams.groupBy(tail.alias("tail")).agg(*[F.sum(c).alias(f"{c}_seen") for c in classes])
        before = grams.groupBy(F.expr(f"left(right(gram, {length}), {length - 1})").alias("before")) \
            .agg(*[F.sum(c).alias(f"{c}_all") for c in classes])
        out = out.withColumns({"tail": tail, "before": F.expr(f"left(right(gram, {length}), {length - 1})")}) \
            .join(seen, "tail").join(before, "before")
        out = out.select("gram", *classes, *[
            ((F.col(f"{c}_seen") + SMOOTHING * (F.col(f"{c}_p") if length > 1 else F.lit(1 / _ALPHABET)))
             / (F.col(f"{c}_all") + SMOOTHING)).alias(f"{c}_p") for c in classes])
    return out.select("gram", (F.log("allow_p") - F.log("block_p")).alias("ratio"))


def _threshold(scores: DataFrame) -> float:
    """Where as large a share of allowed addresses lies below as of blocked above."""
    steps = [i / 200 for i in range(201)]
    quantiles = {r["verdict"]: r["q"] for r in scores.groupBy("verdict").agg(
        F.percentile_approx("score", steps, 10_000).alias("q")).collect()}
    if len(quantiles) < 2:
        return 0.0
    for allowed, blocked in zip(quantiles["allow"], reversed(quantiles["block"])):
        if allowed >= blocked:
            return (allowed + blocked) / 2
    return 0.0


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """A verdict for every row of ``pages``.

    Needs ``page_id`` and ``url``; other columns are ignored.  Returns
    ``page_id``, ``host``, ``path``, ``rule`` (null where none fits),
    ``verdict`` and ``score``, the mean log-likelihood ratio of allowed to
    blocked addresses.  A null url counts as an empty one.  Repeated rows and
    ids each get their row.  Where the rules give examples of one verdict
    only, the threshold is 0.
    """
    host, path = host_and_path(F.col("url"))
    urls = stored(
        pages.select(F.coalesce("url", F.lit("")).alias("url")).distinct()
        .withColumns({"host": host, "path": path})
        .withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
        .select("url", "host", "path", "fit.rule", "fit.verdict",
                (F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0).alias("held_out"),
                F.monotonically_increasing_id().alias("nr")), "url-filter-urls")
    letters = urls.select("nr", F.explode(_grams(F.col("url"))).alias("gram"),
                          F.when(~F.col("held_out"), F.col("verdict")).alias("example"))
    counts = letters.groupBy("gram").agg(
        *[F.sum(F.when(F.col("example") == v, 1).otherwise(0)).alias(v) for v in ("allow", "block")])
    ratios = stored(_gram_ratios(stored(counts, "url-filter-grams")), "url-filter-ratios")
    scores = letters.join(ratios, "gram").groupBy("nr").agg(F.avg("ratio").alias("score"))
    judged = stored(urls.join(scores, "nr"), "url-filter-scores")
    threshold = _threshold(judged.where("held_out and verdict is not null"))
    verdict = F.coalesce("verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return pages.select("page_id", F.coalesce("url", F.lit("")).alias("url")) \
        .join(judged.select("url", "host", "path", "rule", verdict.alias("verdict"), "score"), "url") \
        .select("page_id", "host", "path", "rule", "verdict", "score")


def filter_urls_job(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts for the addresses of all pages."""
    return filter_urls(corpus_table(spark, root, "pages"))
