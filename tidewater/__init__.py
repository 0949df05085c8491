"""tidewater: batch and streaming event analytics on Spark SQL.

Plain functions take DataFrames (or a folder of Parquet tables) and return
DataFrames. Order-sensitive operators always take explicit ordering columns,
because Spark rows carry no implicit arrival order.
"""

import sys

from pyspark import cloudpickle

# Python code that runs inside tasks (keyed state, grouped pandas steps) is
# shipped by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
