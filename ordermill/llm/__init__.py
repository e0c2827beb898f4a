"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it."""

import sys

from pyspark import cloudpickle

# Serialize this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
