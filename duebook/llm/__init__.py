"""Operators that prepare text for training language models.

Each module defines one operator, and `queries` applies them to a directory of corpus tables. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
