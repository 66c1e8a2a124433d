"""Train, apply and diagnose feed-forward classifiers on Spark tables of any size."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value to ship the NumPy helpers with each task, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
