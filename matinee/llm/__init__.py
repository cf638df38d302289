"""Text preprocessing for language model training: filtering, deduplication, scoring, tokenization and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise, null
text is treated as empty, every input row produces a result regardless of its id, extra columns are
ignored regardless of their names, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
