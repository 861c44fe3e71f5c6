"""Operators that prepare a text corpus for training language models. See ``README.md`` in this directory."""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value, so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
