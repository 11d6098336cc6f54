"""Text corpus preprocessing for language model training.

Nothing else in tickloom imports this package. A corpus is a DataFrame with one row per document,
an integer `doc_id` column and a `text` column. Operators that add columns overwrite existing
columns of the same name and preserve all others.
"""
