"""LLM training data preparation: extraction, filtering, deduplication and mixing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise, they handle edge cases the same way:

- Each row is a separate document, even if its id is null or duplicated.
- Null text is treated as empty, and text is never truncated.
- Other columns pass through, unless overwritten by an output column with the same name.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
