"""Corpus preparation for language model training: scoring, deduplication, decontamination and mixing.

All operators take documents with an integer `doc_id` and a `text` column, and handle edge cases the same way:

- Null text is treated as empty, long text is never truncated, and empty input produces an empty result.
- Per-document operators return one output row per input row, regardless of `doc_id`.
- Cross-document operators deduplicate by `doc_id`, following `documents.deduplicate_documents`.
- Extra columns never affect the result. An input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
