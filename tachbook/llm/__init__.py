"""Operators that turn a text corpus into training data. Nothing else in the library imports them."""

import sys

from pyspark import cloudpickle

# Serialize task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
