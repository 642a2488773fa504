"""Text corpus preparation for language model training: extraction, filtering, deduplication and mixing.

Document operators take a DataFrame with ``doc_id`` (an integer) and ``text`` columns and follow these conventions:

- Null text is treated as empty. Texts are never truncated; only one text at a time has to fit in task memory.
- A null ``doc_id`` sorts last. Rows with the same id but different text are separate documents.
- Rows with the same id and text are one document, and each row receives that document's result.
- Empty input produces empty output.
- Extra columns never affect results, regardless of name. Operators that filter or rewrite rows pass them through.
"""
