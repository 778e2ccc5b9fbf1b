"""Text corpus preparation for language models: filtering, deduplication, scoring, formatting and search.

Each module defines one operator, a function from DataFrames to a DataFrame. ``jobs`` applies them to a directory of
tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
