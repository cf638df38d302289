"""Estimate how strongly each recommendation rule predicts future rentals, using logistic regression."""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.recommendations.coverage import (
    RULE_COMBINATIONS,
    RuleCoverage,
    count_films,
)
from matinee.recommendations.evaluation import HOLDOUT_START, get_rented_pairs
from matinee.recommendations.evidence import Evidence
from matinee.recommendations.rules import Rule
from matinee.session import run_concurrently
from matinee.sources.tables import Sources

TERMS = [*(rule.column for rule in Rule), "intercept"]

# One row per combination of rules, one column per term.
DESIGN_MATRIX = np.array(
    [[*(rule in rules for rule in Rule), True] for rules in RULE_COMBINATIONS],
    dtype=np.int64,
)


def count_outcomes(
    evidence: Evidence, holdout: Sources
) -> tuple[np.ndarray, np.ndarray]:
    """Count (customer, unwatched ranked film) pairs per rule combination, in total and rented in ``holdout``.

    These 32 counts are sufficient statistics, so the customer-film cross join is never materialized.
    """
    coverage = RuleCoverage(evidence)
    pair_counts = coverage.terms().agg(
        *[count_films(combination.__eq__) for combination in RULE_COMBINATIONS]
    )
    first_rentals = get_rented_pairs(holdout).join(
        evidence.watched, ["customer_id", "film_id"], "left_anti"
    )
    rented_counts = coverage.rules_met(first_rentals).agg(
        *[F.count_if(F.col("rules") == rules.value) for rules in RULE_COMBINATIONS]
    )
    n_examples, n_positives = run_concurrently(
        holdout.spark, pair_counts.first, rented_counts.first
    )
    return np.array(list(n_examples)), np.array(list(n_positives))


def fit_logistic(
    design: np.ndarray, n_examples: np.ndarray, n_positives: np.ndarray
) -> np.ndarray:
    """Fit weights by damped Newton steps, minimising the summed logistic loss plus half their squared L2 norm."""
    weights = np.zeros(design.shape[1])
    for _ in range(500):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (n_examples * probs - n_positives) + weights
        hessian = design.T * (n_examples * probs * (1 - probs)) @ design + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        # A step that changes every example's log-odds by at most 1 is guaranteed to reduce the loss.
        max_logit_change = np.abs(design @ step).max()
        weights -= step / max(max_logit_change, 1.0)
        if max_logit_change < 1e-12:
            break
    return weights


def learned_match_weights(
    spark: SparkSession, source_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Estimate each rule's odds ratio for a customer renting a film in the holdout period."""
    history, holdout = Sources.read(spark, source_dir).split_at(cutoff)
    n_examples, n_positives = count_outcomes(Evidence.gather(history), holdout)
    result_columns = {
        "term": F.lit(TERMS),
        "odds_factor": F.lit(
            np.exp(fit_logistic(DESIGN_MATRIX, n_examples, n_positives))
        ),
        "examples": F.lit(n_examples @ DESIGN_MATRIX),
        "positives": F.lit(n_positives @ DESIGN_MATRIX),
    }
    return (
        spark.range(1)
        .withColumns(result_columns)
        .select(F.inline(F.arrays_zip(*result_columns)))
    )
