"""Restartable Structured Streaming jobs.

Every ``run_*`` function takes a source, an output path, a checkpoint location, and a :class:`Run` that
controls how long the job runs. Results do not depend on restarts or on how the input is split into micro-batches.
"""

import sys

from pyspark import cloudpickle

# Pickle the Python state functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules["streamlens"])
