"""Text and embedding preprocessing for model training. Not imported by the rest of the library.

Embedding operators document their own conventions. Text operators take a DataFrame of documents
with an integer `doc_id` and a `text` column, and return the same rows with additional columns. They
share these conventions:

- Null text is treated as an empty string.
- Input columns pass through, but an output column overwrites an input column of the same name.
- Rows with the same id and text are treated as one document and get the same result. Different
  texts with the same id are separate documents, ordered by a hash of the text.
- Rows with a null id are excluded from comparisons between documents.
- Empty input produces an empty result with the usual schema.
"""
