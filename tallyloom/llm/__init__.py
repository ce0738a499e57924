"""Operators that prepare a text corpus for language-model training.

Unless documented otherwise, operators follow these rules for document tables:

- Only ``doc_id`` and ``text`` are read. Other columns, regardless of name, are ignored or passed through unchanged.
- Null text is treated as an empty string. Texts are never truncated.
- Ids may be null or duplicated. Rows with the same id but different text are separate documents, and null ids sort
  last.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
