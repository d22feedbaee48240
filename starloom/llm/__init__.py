"""Prepare text corpora for language model training.

Most operators take ``docs``, a DataFrame with an integer ``doc_id`` and a ``text`` column. Input
may contain nulls in any column and duplicate rows; each operator documents how it handles them.
Operators that add columns overwrite existing columns of the same name and preserve all others,
regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
