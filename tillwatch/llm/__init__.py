"""Text corpus preprocessing for language model training.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Each operator reads only
the columns it specifies, so other columns may have any name. See README.md in this directory for
an overview.
"""
