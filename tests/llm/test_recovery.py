"""Test that every operator returns the same rows when completed tasks are recomputed."""

import pytest

from matinee.llm import queries
from tests.compare import assert_same_rows, rows
from tests.losses import losing_shuffle_output

REPORTS = [
    queries.token_length_histogram,
    queries.addressable_token_ids,
    queries.benchmark_contamination,
    queries.url_verdicts,
    queries.repeated_word_removal,
    queries.simhash_groups,
    queries.repeated_byte_removal,
    queries.packed_pieces,
    queries.quality_verdicts,
    queries.language_model_scores,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dirs, report):
    baseline = rows(report(spark, sample_dirs["tiny"]))
    with losing_shuffle_output(spark):
        recovered = rows(report(spark, sample_dirs["tiny"]))
    assert baseline
    assert_same_rows(recovered, baseline)
