"""Corpus preprocessing for language-model training: filtering, deduplication and tokenisation.

Unless documented otherwise, an operator reads only ``doc_id`` and ``text``, treats null text as
empty, and returns one row per input row: duplicate rows and rows with null ids are preserved, and
empty input gives an empty result. Extra columns have no effect. Operators that add columns to
their input overwrite any existing column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
