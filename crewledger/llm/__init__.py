"""LLM training data preparation: filtering, deduplication, scanning, mixing, formatting, packing and search."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
