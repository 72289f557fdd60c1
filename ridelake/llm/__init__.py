"""Operators that turn a text corpus into training data for language models.

Each operator selects only its configured input columns, which avoids column name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
