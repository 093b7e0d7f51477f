"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Its operators share these conventions:

- Null text is treated as an empty string, and invalid UTF-8 as U+FFFD.
- Texts are processed in full, without truncation.
- Each row is a separate record, including duplicates and rows with a null id.
- Output columns overwrite input columns of the same name.
- Empty input produces an empty result with the usual schema.
"""
