"""Operators that prepare text corpora for language-model training.

Each module holds one operator as plain ``DataFrame -> DataFrame`` functions;
:mod:`dealstar.llm.jobs` runs them over stored tables.
"""

import sys

from pyspark import cloudpickle

# Worker-side functions are pickled by value, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
