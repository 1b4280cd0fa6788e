"""Text corpus preparation for language model training: filtering, deduplication, tokenization and storage.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. The rest of the library does not
import this package.
"""
