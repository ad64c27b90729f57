"""Feature engineering and machine learning on Spark for loans, taxi trips and network traffic."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
