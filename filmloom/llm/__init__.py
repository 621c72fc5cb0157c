"""Operators that turn a raw text corpus into training data for language models.

Nothing else in filmloom depends on this package. Each operator reads only its documented columns,
so extra input columns never affect the result, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's kernels by value so that executors do not need filmloom installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
