"""Operators that clean, score, deduplicate and pack text for training language models.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns and processes whole documents
of any length. Unless its docstring says otherwise:

- null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD;
- each input row produces one output row, even if IDs are null or duplicated;
- empty input produces empty output;
- extra columns have no effect. Columns added by an operator replace existing columns of the same
  name. Operators that filter or rewrite documents pass other columns through unchanged.
"""
