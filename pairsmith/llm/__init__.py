"""Operators that turn a corpus of documents into training data for language models.

Each takes a DataFrame with `doc_id` and `text`. Null text is treated as empty, and input is never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
