"""shelfstream: retail stock, delivery and word-count pipelines on Apache Spark.

The library is a set of DataFrame -> DataFrame functions (``operators``,
``functions``), table and stream connectors (``sources``), whole jobs that read
a folder of tables (``plans``) and Structured Streaming forms of the same jobs
(``streaming``).  Everything runs as Spark jobs; Python runs on executors only
for the order-dependent stock fold and the threshold search.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run in Python workers (the stock fold, the state functions)
# are shipped by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
