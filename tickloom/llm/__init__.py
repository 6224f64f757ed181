"""Text corpus preprocessing for language model training: cleaning, deduplication, tokenization and packing.

Documents are DataFrames with the columns ``doc_id`` (an integer) and ``text``. See ``README.md`` in this
directory for the operators. Nothing else in the library depends on this package.
"""
