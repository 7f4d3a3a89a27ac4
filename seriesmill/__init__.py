"""Load, store and serve collections of indicator time series with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run inside tasks by value, so executors need numpy and pyarrow
# but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
