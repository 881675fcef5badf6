"""Sales ETL and analytics on PySpark.

``sources`` and ``sinks`` read and write data, ``functions`` and ``operators`` transform it,
``analytics`` and ``models`` analyze orders, and ``jobs`` and ``streaming`` compose these into
pipelines. ``plans`` applies all of them to a directory of the wholesaler's tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks
# and the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
