"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``. Unless documented otherwise, an operator
returns one row per input row, passes other columns through, overwrites any column with the same
name as one of its outputs, and returns an empty DataFrame for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
