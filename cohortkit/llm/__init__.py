"""Text corpus preparation for language-model training: filtering, deduplication, formatting and mixing."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
