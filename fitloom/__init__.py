"""Profile tables, prepare features, and train and compare models, all as Spark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
