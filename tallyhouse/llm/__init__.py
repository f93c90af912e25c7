"""Operators that turn a table of documents into training data for language models.

Every operator takes documents with the columns ``doc_id`` (an integer) and ``text``. Unless its docstring says
otherwise:

- Null text is treated as empty, and long texts are never truncated.
- Every input row produces one output row, even if its ``doc_id`` is null or duplicated.
- Other columns are never read, so they may have any name. Functions that filter documents pass them through unchanged.
- Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
