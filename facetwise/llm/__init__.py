"""Text corpus preprocessing for language model training.

Operators take documents as a DataFrame with an integer ``doc_id`` and a ``text``. They share these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Reporting operators return ``doc_id`` and their own output columns. Filtering operators preserve the
  input schema. Additional input columns are never read, regardless of their names.
- Unless documented otherwise, an operator returns one result per input row, including duplicate
  rows and null ids, and no rows for empty input.

The spelling, phrase and embedding operators do not report per document, and describe their own conventions.
"""
