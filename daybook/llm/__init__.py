"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame with ``doc_id`` and ``text`` and handle edge cases consistently:

- Null text is treated as an empty string.
- ``doc_id`` need not be unique or present: every row is evaluated on its own text.
- Other columns may have any name. When an operator passes them through, its output columns
  overwrite those with the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
