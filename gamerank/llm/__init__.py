"""Operators that prepare a text corpus for training a language model.

They take and return DataFrames. `queries` applies each one to the tables in a data directory. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
