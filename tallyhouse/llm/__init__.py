"""Text corpus preprocessing for language model training. Nothing else in tallyhouse depends on this package."""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
