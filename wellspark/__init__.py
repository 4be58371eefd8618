"""Spark jobs that prepare oil and gas well data for production analysis and forecasting."""

import sys

from pyspark import cloudpickle

from wellspark.settings import Settings
from wellspark.sources.inputs import InputFolder
from wellspark.sources.target import Target

__all__ = ["InputFolder", "Settings", "Target"]

# Pickle the few Python helpers that run inside tasks by value, so this package does not need
# to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
