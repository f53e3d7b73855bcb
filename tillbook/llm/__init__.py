"""Text preprocessing for LLM training: filtering, deduplication, scanning and tokenization.

Operators take documents with the columns ``doc_id`` and ``text``. Unless documented otherwise,
they all handle edge cases the same way:

- Each input row produces one output row, so duplicates are preserved and empty input gives empty
  output. Null and duplicate ``doc_id`` values pass through unchanged.
- Null text is treated as an empty string, and long text is never truncated.
- Invalid UTF-8 bytes are replaced with U+FFFD.
- Extra columns are never read, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
