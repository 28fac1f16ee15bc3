"""Text preprocessing for language model training: filtering, deduplication, mixing, formatting and packing.

The operators take and return DataFrames. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
