"""Build VAT tables, returns and audit checks from flattened financial audit files with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the small amount of Python task code by value so executors don't need vatloom installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
