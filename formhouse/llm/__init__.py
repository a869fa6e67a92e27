"""Operators that turn a text corpus into training data for language models.

They take DataFrames with ``doc_id``, ``text`` and, where needed, ``source`` columns. Other columns
are ignored or passed through; output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
