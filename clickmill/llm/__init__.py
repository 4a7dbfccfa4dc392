"""Text corpus preparation for language model training: filtering, deduplication, mixing, scoring and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
