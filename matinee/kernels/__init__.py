"""Python kernels that run inside Spark tasks, each on a batch of bounded size.

They import nothing else from this library and are pickled by value with the task, so executors
need NumPy and PyArrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
