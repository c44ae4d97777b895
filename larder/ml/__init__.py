"""Training, evaluating, explaining and storing waste-risk classifiers with Spark ML."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed. Data is sent as plain tuples and arrays.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
