"""Operators that prepare a corpus for training a language model.

All operators take a DataFrame with an integer `doc_id` and a `text` column, and follow these rules:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Rows with a null id are ignored, because the output could not reference them.
- Duplicate rows and ids are allowed. Each row is counted and produces its own output row.
- Other columns are ignored, regardless of their names.
- Empty input produces empty output.
- Texts are never truncated. A task processes about 1 MB of text at a time, or one longer text.
"""
