"""Prepare a text corpus for training: search, filtering, deduplication, scoring and packing.

Functions that run in tasks are pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
