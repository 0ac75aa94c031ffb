"""Operators that prepare text, URLs and embeddings for training language models.

Unless documented otherwise, an operator reads only the columns it names, treats null text as empty,
drops rows with a null id, and returns an empty result for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
