"""Operators that turn a raw corpus into LLM training data. The rest of the library does not depend on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
