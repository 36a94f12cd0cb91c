"""Operators that turn a table of raw documents into training data for language models.

Every text operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and follows these rules:

- A document is identified by the composite key of id and text. Null ids are valid and sort last.
- Null text is treated as an empty string. Texts are never truncated.
- Extra columns may have any name. Reports ignore them, and functions that return documents pass them through.
- Empty input produces an empty result with the usual schema.
- Randomness is controlled by a ``seed``, so results are deterministic regardless of partitioning.
"""
