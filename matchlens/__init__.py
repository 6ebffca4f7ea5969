"""Match telemetry analytics on Spark: hero state, combat totals, team views and stream metrics.

Python code that runs inside tasks (pandas UDFs, grouped maps, stateful
stream processors) is shipped with each task by value, so executors need
no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
