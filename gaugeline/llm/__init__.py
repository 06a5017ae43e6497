"""Text preprocessing for language model training: extraction, filtering, deduplication, scoring and packing.

A documents table has an integer ``doc_id`` and a string ``text``. There are two kinds of operators.

- Operators that *annotate* add columns and return every input row, including rows with a null or duplicate
  id. An added column overwrites an input column of the same name.
- Operators that compare or combine documents return only their output columns. They drop rows with a null
  id and deduplicate by id, keeping the lexicographically greatest text.

Null text is treated as empty. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
