"""Text corpus preprocessing for language model training.

Operators take documents as a DataFrame with `doc_id` and `text`, and share these conventions:

- Every row is a document. Duplicate rows are treated as separate documents, and ids may be null
  or non-unique.
- Null text is treated as an empty string. Text is never truncated on read.
- An operator either returns `doc_id` and its own columns, or adds its columns to the input. In
  the latter case it overwrites input columns with the same names and preserves all others.
- Empty input produces an empty result with the usual schema.

The rest of the library does not depend on this package.
"""
