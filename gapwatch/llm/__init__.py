"""Corpus preparation for LLM training: filtering, deduplication, source mixing and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns, and read only the
columns they specify. Ids may be null or duplicated: every row is a separate document.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
