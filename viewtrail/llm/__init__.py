"""Operators that turn a table of documents into training data for language models.

Documents have the columns ``doc_id`` and ``text`` (plus ``source`` for data mixing); vectors have ``vec_id`` and
``embedding`` (plus ``label`` for deduplication). Operators that add columns overwrite only their documented output
columns and preserve all others. ``drop_*`` functions return the input columns unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
