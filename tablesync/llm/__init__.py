"""Operators for preparing language-model training data from a `documents` table.

Each module holds one operator with its general interface and a job of ``(spark, root)`` that
applies it to the tables in ``root``.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
