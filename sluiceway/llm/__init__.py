"""Operators that prepare a text corpus for training a language model.

They take DataFrames with ``doc_id`` and ``text`` columns and handle edge cases consistently:

- Null text is treated as empty text, and empty input produces empty output.
- Texts are processed in full regardless of length.
- Other columns are never read, so their names cannot collide with an operator's own columns.
- Operators that compute document metrics return one row per input row, including duplicates.
- When documents are compared, rows with the same ``doc_id`` are treated as one document and get
  the same result. Rows without a ``doc_id`` are excluded from comparison.

Ranked search and embedding whitening document their own handling of duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
