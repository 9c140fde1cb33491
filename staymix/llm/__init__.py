"""Text corpus preparation for language model training: filtering, deduplication, scoring, search and tokenization.

The operators take and return DataFrames; :mod:`staymix.llm.jobs` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
