"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of texts; ``jobs`` applies them to the ``documents``,
``benchmark`` and ``pages`` tables.  Functions of this subpackage travel to executors by value, so
a cluster need not have the package installed on its workers.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
