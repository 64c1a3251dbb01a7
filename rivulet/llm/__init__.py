"""Operators for preparing language-model training data.

Each module holds one operator with its own docstring; ``jobs`` applies them to
whole tables. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this subpackage's functions along, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
