"""Operators that turn a document corpus into training data: sharding, source
mixing, deduplication, decontamination, fingerprints and text classifiers."""

import sys

from pyspark import cloudpickle

# Functions travel to the executors whole, which thus need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
