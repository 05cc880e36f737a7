"""Prepare text corpora for training language models.

Operators take and return DataFrames; `queries` applies them to the stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
