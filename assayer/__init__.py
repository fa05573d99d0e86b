"""Profiling, cleaning, classification and plan analysis on Spark DataFrames."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few functions that run in Python workers are serialised with their tasks.
# Executors then need only NumPy, pandas and PyArrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
