"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Its operators share these conventions:

- Documents have an integer ``doc_id`` and a ``text`` column. Null text is treated as empty.
- An operator that adds columns returns one output row per input row, including duplicates. Added
  columns replace input columns of the same name; all others pass through unchanged.
- Empty input yields an empty result with the usual schema.
- Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""
