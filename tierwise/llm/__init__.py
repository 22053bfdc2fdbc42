"""Operators that prepare a text corpus for training language models.

Documents have an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row, including duplicates, produces one output row, so empty input produces empty output;
- other columns pass through unchanged, except that an output column overwrites one with the same name.
"""
