"""NumPy kernels that run on Arrow batches. They are pickled by value so executors do not need the package installed."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
