"""Operators that prepare a text corpus for training language models.

All take a DataFrame of documents with an integer `doc_id` and a string `text`, and handle edge cases the same way:

- A null text is treated as empty. A null `doc_id` sorts after all other ids.
- Every input row gets a result, including duplicate rows. Empty input gives empty output.
- Texts are never truncated, regardless of length.
- Extra columns are allowed. Columns added by an operator overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
