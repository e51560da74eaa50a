"""Operators that prepare a text corpus for language-model training.

All operators follow the same conventions. Documents are rows with ``doc_id`` (bigint) and ``text``
columns. Null text is treated as empty, text is never truncated, and empty input produces empty
output. An added column replaces any input column with the same name (case-insensitive).
"""
