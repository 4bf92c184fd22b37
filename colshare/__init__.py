"""colshare: analytics and model jobs over tables whose columns are held by several owners.

Each owner ("party") holds some columns about overlapping records. The library matches
records on shared keys, assembles them into one logical table while tracking which party
owns which column, prepares features, profiles and correlates columns, trains and applies
linear and boosted-tree models, evaluates predictions, and analyses job-status events, all
as Spark DataFrame and Structured Streaming jobs.

Everything runs inside one Spark application, so the library reproduces results and
output routing between parties; it offers no cryptographic privacy between them.
"""

import sys

__all__ = ["__version__"]
__version__ = "0.1.0"

# The few functions that run inside Python workers (per-partition passes of mapInPandas)
# are shipped with their tasks by value, so executors need no installed copy of this
# package and need not see the driver's import path.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
