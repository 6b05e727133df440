"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames;
``jobs`` applies them to the tables of a data folder.  Code that runs in
Python workers is pickled by value, so workers need no installed package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
