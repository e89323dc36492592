"""Economic time series on Spark: from raw JSON snapshots to facts, analyses and forecasts."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few functions that run inside tasks by value, so the package does not have to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
