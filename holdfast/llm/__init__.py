"""Operators that turn raw text into training data for language models.

Unless documented otherwise, each document operator follows these conventions:

- It reads the ``text`` column without truncation. Null text is treated as empty.
- It returns one row per input row, so duplicates are preserved and empty input produces empty output.
- It passes through the columns listed in ``keep`` (all by default) unchanged, including nulls.
  An input column whose name matches an output column (case-insensitively) is overwritten.
"""
