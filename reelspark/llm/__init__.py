"""Preprocessing of web pages and documents into training data for language models.

Document operators take a DataFrame with ``doc_id`` and ``text``, and handle edge cases alike:

- A null text is treated as empty, and an empty DataFrame produces an empty result.
- Other columns are passed through. A column with the same name as an output column is overwritten.
- Texts are never truncated. A task holds one batch of rows, or a single text if that is larger.
- Row-wise operators (quality, tokens, HTML) return a result for every row, including duplicates
  and regardless of its id.
- Operators that join on ids (deduplication, decontamination) treat rows with the same ``doc_id``
  as versions of one document and use the one with the longest text. Rows with a null id are
  excluded from comparisons and passed through unchanged.
"""
