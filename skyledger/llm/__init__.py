"""Text corpus preparation for language model training: filtering, deduplication, mixing and encoding.

A documents table has a `doc_id` column of type long and a `text` column. There are two kinds of operator:

- Per-document operators are column functions. They return a value for every row, regardless of
  its ID or any duplicates.
- Cross-document operators return one row per `doc_id`. They drop rows with a null ID and treat
  rows with the same ID as one document (see `corpus.deduplicate_by_id`).

Null text is treated as an empty string. Other columns are never read, so their names cannot collide.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
