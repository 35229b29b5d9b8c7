"""Operators that prepare a text corpus for language model training. See README.md in this folder."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pandas and pyarrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
