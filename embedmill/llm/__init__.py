"""Operators that prepare a text corpus for language-model training.

Operators read `doc_id`, `text` and any columns specified in their parameters. Other columns are
ignored, so they may have any name. Null text is treated as an empty string, texts are never
truncated, and empty input produces empty output.
"""
