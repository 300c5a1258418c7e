"""Spending analytics for many income and expense ledgers at once, on Apache Spark."""

import sys

from pyspark import cloudpickle

from ledgerloom.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]

# Pickle by value so the few functions that run in Python workers are serialized with their tasks.
# Executors then need only numpy and pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
