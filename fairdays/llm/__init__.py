"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. See ``README.md`` in this directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
