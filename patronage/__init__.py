"""Customer value analytics on Spark: from order lines to forecasts, intervals and targeting decisions."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy kernels with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
