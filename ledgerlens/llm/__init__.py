"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` applies
them to whole tables. Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside Spark tasks carry their code with them, so the
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
