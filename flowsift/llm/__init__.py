"""Operators that turn web pages and raw text into training data for language models.

Nothing else in flowsift imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need flowsift installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
