"""Test report queries that post-process an operator's output, using the sample tables."""

from hashlib import sha256
from itertools import groupby

from matinee.llm.corpus import read_table
from matinee.llm.queries import (
    repeated_byte_removal,
    repeated_word_removal,
    simhash_groups,
)
from tests.compare import assert_matches_definition, rows
from tests.llm.test_repeats import reference_repeat_coverage, kept
from tests.llm.test_simhash import reference_groups


def test_word_removal_matches_reference_sql(spark, sample_dirs):
    source_dir = sample_dirs["small"]
    assert (
        assert_matches_definition(
            repeated_word_removal(spark, source_dir),
            "repeated_word_removal",
            source_dir,
        )
        > 0
    )


def test_byte_removal_reports_digest_of_remaining_bytes(spark, sample_dirs):
    corpus = rows(read_table(spark, sample_dirs["tiny"], "documents"), "doc_id", "text")
    assert rows(repeated_byte_removal(spark, sample_dirs["tiny"])) == [
        (
            doc_id,
            len(text),
            sum(removal_mask),
            sum(is_removed for is_removed, _ in groupby(removal_mask)),
            sha256(bytes(kept(text, removal_mask))).hexdigest(),
        )
        for doc_id, text, removal_mask in reference_repeat_coverage(corpus, bytes, 400)
    ]


def test_fingerprints_are_formatted_as_16_hex_digits(spark, sample_dirs):
    corpus = rows(read_table(spark, sample_dirs["tiny"], "documents"), "doc_id", "text")
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_groups(corpus)
    ]
    assert rows(simhash_groups(spark, sample_dirs["tiny"])) == expected
