"""Operators that turn a raw corpus into training data. No other subpackage depends on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors can run its UDFs without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
