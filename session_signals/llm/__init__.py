"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator takes a DataFrame with an integer ``doc_id`` and a string
``text``. It reads no other columns, so they cannot collide with its intermediate column names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
