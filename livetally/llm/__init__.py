"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. In all operators, null
text is treated as empty, other columns may have any name, and empty input produces empty output.
Each operator documents how it handles duplicate rows and null ids.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
