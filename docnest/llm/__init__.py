"""Preparing text corpora for language-model training, as Spark jobs.

Nothing else in the library imports this subpackage. Each module holds one operator that
takes DataFrames and parameters, plus a query that runs it on a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions defined here reach the executors by value, so the library needs to be installed
# only where the session is started.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
