"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this subpackage. Each operator takes and returns DataFrames;
``jobs`` applies them to a directory of tables with production parameters.
"""

from pyspark import cloudpickle

import pricepanel

# Pickle helpers by value with each task, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(pricepanel)
