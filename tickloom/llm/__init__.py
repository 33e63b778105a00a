"""Operators that prepare text corpora for training language models. Nothing else in the library imports them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so task code ships with the job and executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
