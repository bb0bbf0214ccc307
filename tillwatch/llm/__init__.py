"""Operators that prepare a text corpus for training language models.

Spark handles partitioning and shuffles; NumPy and Arrow do the computation within each task. Task
code is pickled by value, so executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
