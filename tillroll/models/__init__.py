"""Models for segmentation, prediction, forecasting, recommendation and effect estimation.

Spark aggregates sales per customer or per day and does all work that scales with data volume.
The few NumPy helpers that run inside tasks are pickled by value, so executors need NumPy
and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
