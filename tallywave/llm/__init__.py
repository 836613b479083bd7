"""Operators that prepare a text corpus for training language models.

Input documents have ``doc_id`` and ``text`` columns. Per-document operators also accept ``keep``, the input columns
to pass through to the result, so filtering needs no join. Other columns are ignored, and an output column replaces
any passthrough column with the same name. Empty input produces an empty result. Texts are never truncated, and
invalid UTF-8 bytes are decoded as replacement characters.

Nothing else in the library depends on this package.
"""
