"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, operators take DataFrames with ``doc_id`` and ``text`` columns. Null
text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD. Reporting operators ignore
all other columns, while filtering operators pass them through unchanged, regardless of their
names. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
