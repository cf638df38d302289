"""The command line: ``python -m matinee.llm JOB --source-dir ...``."""

import sys

from matinee.cli import main
from matinee.llm import queries

JOBS = (
    queries.quality_verdicts,
    queries.url_verdicts,
    queries.simhash_groups,
    queries.repeated_word_removal,
    queries.repeated_byte_removal,
    queries.benchmark_contamination,
    queries.language_model_scores,
    queries.token_length_histogram,
    queries.addressable_token_ids,
    queries.packed_pieces,
)

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
