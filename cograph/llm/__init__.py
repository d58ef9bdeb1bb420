"""Operators that prepare a text corpus for training language models.

*Documents* are a DataFrame with ``doc_id`` and ``text`` columns; some operators also need ``lang`` and ``source``.
Null text is treated as empty, and a *word* is a run of characters other than ASCII whitespace. Operators
that add columns preserve all rows and all other columns, and overwrite any existing column of the same name.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with each task, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
