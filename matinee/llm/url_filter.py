"""Rule-based URL filtering, falling back to a classifier trained on the URLs that match a rule.

Two character n-gram models are trained, one on allowed URLs and one on blocked URLs. Each interpolates all
context lengths up to its order with Witten-Bell smoothing, which favours the longest frequently seen
contexts. A URL's score is the mean per-character log-likelihood ratio of the two models.
Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.llm.corpus import ascii_lower, lookup_join
from matinee.operators.skew import salted_join
from matinee.storage.scratch import materialize, materialized

ALLOW, BLOCK = VERDICTS = ("allow", "block")

ORDER = 4
# One in this many distinct labelled URLs is held out of training to calibrate the threshold.
CALIBRATION_FOLDS = 5
# Step size of the threshold search, in nats per character.
THRESHOLD_STEP = 0.001

# Padding characters around a URL, and the uniform base probability of a character.
START, END = "\x02", "\x03"
UNSEEN_PROBABILITY = 1 / 256


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], order: int = ORDER
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``model_verdict`` for every row.

    The longest matching rule sets the verdict, with ties broken by rule order. Unmatched URLs fall back
    to the models, which are trained on the distinct matched URLs. A null URL is treated as empty and
    has an empty host and path, like any URL without ``://``. Unless the rules produce both allowed and
    blocked examples, all scores are 0 and the models allow everything.
    """
    urls = pages.select(
        "page_id", F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url")
    )
    scored_urls = score_urls(
        _with_rules(urls.select("url").distinct(), rules).select("url", "label"), order
    )
    model_verdict = F.when(
        F.col("score") >= calibrate_threshold(scored_urls), ALLOW
    ).otherwise(BLOCK)
    scored_pages = salted_join(
        _with_rules(urls, rules),
        scored_urls.select("url", "score"),
        "url",
        spread_by="page_id",
    )
    verdict = F.coalesce("label", model_verdict).alias("verdict")
    return scored_pages.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict,
        "score",
        model_verdict.alias("model_verdict"),
    )


def _with_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its verdict as ``label``."""
    url_pattern = "://([^/?#]*)([^?#]*)"
    parsed = urls.withColumns(
        {
            "host": ascii_lower(F.regexp_extract("url", url_pattern, 1)),
            "path": F.regexp_extract("url", url_pattern, 2),
        }
    )
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": longest_match[0], "label": longest_match[1]})


@materialized
def score_urls(urls: DataFrame, order: int = ORDER) -> DataFrame:
    """Add ``score`` and ``held_out`` to distinct rows of ``url`` and ``label`` (a verdict or null).

    The models are trained on every labelled URL that is not held out. A positive score favours allowing.
    """
    is_held_out = F.col("label").isNotNull() & (
        F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0
    )
    examples = materialize(urls.select("url", "label", is_held_out.alias("held_out")))

    # An n-gram is a character plus its preceding context. The lookahead extracts overlapping n-grams in one pass.
    padded_url = F.concat(F.lit(START * order), "url", F.lit(END))
    ngram = F.explode(
        F.regexp_extract_all(padded_url, F.lit(f"(?s)(?=(.{{{order + 1}}}))."))
    )
    digest = F.unhex(F.md5("url")).alias("digest")
    ngrams = examples.select("*", digest).select(
        "digest", "label", "held_out", ngram.alias("gram")
    )

    count_exprs = [
        F.count_if(~F.col("held_out") & (F.col("label") == verdict)).alias(verdict)
        for verdict in VERDICTS
    ]
    log_ratios = materialize(
        _compute_log_ratios(
            materialize(ngrams.groupBy("gram").agg(*count_exprs)), order
        )
    )
    scored_ngrams = lookup_join(
        ngrams.select("digest", "gram"),
        log_ratios,
        "gram",
        "inner",
        row_bytes=4 * order + 40,
        spread_by="digest",
    )
    scores = scored_ngrams.groupBy("digest").agg(
        F.avg("log_ratio").cast("double").alias("score")
    )
    return examples.select("*", digest).join(scores, "digest").drop("digest")


def _compute_log_ratios(ngram_counts: DataFrame, order: int) -> DataFrame:
    """For each ``gram``, compute the ``log_ratio`` of its last character's probability under the two models."""
    suffix = F.explode(
        F.array(*[F.right("gram", F.lit(length + 1)) for length in range(order + 1)])
    )
    suffixes = ngram_counts.withColumn("ending", suffix)
    suffix_counts = suffixes.groupBy("ending").agg(
        *[F.sum(verdict).alias(verdict) for verdict in VERDICTS]
    )

    # Window partitions stay small: a context has at most one row per distinct character.
    context_window = Window.partitionBy(F.left("ending", F.length("ending") - 1))

    def compute_smoothing_terms(verdict: str) -> Column:
        """Return the character's discounted probability and the backoff weight for the next shorter context."""
        context_count = F.sum(verdict).over(context_window)
        n_distinct = F.count_if(F.col(verdict) > 0).over(context_window)
        discounted_prob = F.try_divide(F.col(verdict), context_count + n_distinct)
        backoff_weight = F.try_divide(n_distinct, context_count + n_distinct)
        return F.struct(
            F.coalesce(discounted_prob, F.lit(0.0)).alias("own"),
            F.coalesce(backoff_weight, F.lit(1.0)).alias("rest"),
        )

    def interpolate_probability(verdict: str) -> Column:
        return F.aggregate(
            f"steps.{verdict}",
            F.lit(UNSEEN_PROBABILITY),
            lambda acc, step: step.own + step.rest * acc,
        )

    smoothing_terms = materialize(
        suffix_counts.select(
            "ending",
            *[compute_smoothing_terms(verdict).alias(verdict) for verdict in VERDICTS],
        )
    )
    steps = salted_join(
        suffixes.select("gram", "ending"), smoothing_terms, "ending", spread_by="gram"
    )
    sorted_steps = F.array_sort(
        F.collect_list(F.struct(F.length("ending"), *VERDICTS))
    ).alias("steps")
    are_both_trained = (F.col("steps")[0][ALLOW].rest < 1) & (
        F.col("steps")[0][BLOCK].rest < 1
    )
    log_ratio = F.when(
        are_both_trained,
        F.log(interpolate_probability(ALLOW) / interpolate_probability(BLOCK)),
    ).otherwise(0.0)
    # Cast to decimal so that scores do not depend on summation order.
    return (
        steps.groupBy("gram")
        .agg(sorted_steps)
        .select("gram", log_ratio.cast("decimal(14,9)").alias("log_ratio"))
    )


def calibrate_threshold(scored_urls: DataFrame) -> float:
    """Return the allow threshold that minimises the balanced error rate on the held-out URLs.

    If a score gap separates the labels, its midpoint is used. Returns 0 if either label has no held-out URL.
    """
    score_bin = F.floor(F.col("score") / THRESHOLD_STEP).alias("step")
    count_exprs = [F.count_if(F.col("label") == verdict) for verdict in VERDICTS]
    # Safe to collect: smoothing bounds the scores, and therefore the number of bins.
    histogram = sorted(
        scored_urls.where("held_out").groupBy(score_bin).agg(*count_exprs).collect()
    )
    total_allowed, total_blocked = (
        sum(row[column] for row in histogram) for column in (1, 2)
    )
    best_gain, gain, threshold = 0, 0, 0.0
    for (lower_bin, n_allowed, n_blocked), (upper_bin, _, _) in zip(
        histogram, histogram[1:]
    ):
        gain += n_blocked * total_allowed - n_allowed * total_blocked
        if gain > best_gain:
            best_gain = gain
            threshold = (lower_bin + 1 + upper_bin) / 2 * THRESHOLD_STEP
    return threshold
