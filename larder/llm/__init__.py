"""LLM training data preparation: filtering, deduplication, mixing, sharding and formatting."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, PyArrow and xxhash installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
