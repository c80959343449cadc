"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and applies these rules:

- Rows with a null ``doc_id`` are dropped.
- Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text.
- Null text is treated as an empty string, and text is never truncated.
- Extra columns are ignored, regardless of their names.
- Empty input produces an empty result with the same output schema.

Nothing else in the library imports this package.
"""
