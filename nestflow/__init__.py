"""Load nested JSON from APIs, files and streams into serving tables, and query them."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that executor-side functions are serialized with their tasks and the package
# only needs to be installed where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
