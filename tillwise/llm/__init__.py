"""Text preprocessing for language model training: extraction, filtering, deduplication, scanning and tokenisation.

The operators take a DataFrame of documents with `doc_id` and `text` columns and handle edge cases consistently:

* Null text is treated as empty, and text is never truncated.
* Each input row produces one output row, so empty input produces empty output. Duplicate rows get identical results.
* When documents are compared, those without an id get a surrogate key; see `documents.document_key`.
* Other columns never affect results. A pass-through column is overwritten if an output column has the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
