"""Operators that prepare text corpora for training language models."""

from pyspark import cloudpickle

import tillhouse

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(tillhouse)
