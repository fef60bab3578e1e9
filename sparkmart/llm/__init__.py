"""Operators that turn a corpus into training data for language models.

They take a DataFrame with `doc_id` and `text` columns and handle edge cases consistently:

- Null text is treated as empty. A null id is a valid id and sorts first.
- Rows with the same id and text are one document. Rows sharing only an id are separate documents.
- Other columns are ignored or passed through, regardless of name. A column added by an operator
  replaces any existing column with the same name.
- Texts are never truncated. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
