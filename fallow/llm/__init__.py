"""Operators that prepare a text corpus for language model training.

Documents are rows with `doc_id` and `text` columns. Other columns are passed through or ignored, and
an operator's output columns overwrite existing columns with the same name. Nothing else in the library
depends on this package.
"""
