"""Operators that prepare a text corpus for language model training. See README.md in this package for an overview.

The rest of the library does not import this package.
"""

import sys

from pyspark import cloudpickle

from feedloom.sources import transfer

# Pickle the helpers by value so they ship with each task and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(transfer)
