"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. They all
handle edge cases the same way:

- Rows with a null ``doc_id`` are dropped because they cannot be referenced.
- Rows are deduplicated by ``doc_id``, keeping the lexicographically smallest text.
- Null text is treated as an empty string, and long text is not truncated.
- Other columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
