"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator takes a DataFrame with `doc_id` and `text` columns, and:

- treats null text as an empty string and always processes the full text;
- returns one output row per input row, preserving null IDs, duplicate IDs and duplicate rows;
- returns an empty result for empty input;
- ignores other columns regardless of their names, or passes them through if it filters or rewrites rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
