"""Operators that prepare text, conversations and embeddings as training data."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
