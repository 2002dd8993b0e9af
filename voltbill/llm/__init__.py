"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Tasks get this package's code with their function, so executors need no copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
