"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text` column. Unless documented otherwise:

- null text is treated as empty, and long text is never truncated;
- every input row produces a result, even if its ID is null or duplicated;
- where order matters, documents are sorted by ID (nulls last), then by a hash of the text;
- extra columns are never read, so their names cannot collide with output columns;
- empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
