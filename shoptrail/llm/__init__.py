"""Text corpus preparation for language model training: auditing, filtering, deduplication, mixing and packing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column; some also read
``lang`` or ``source``. They select those columns first, so extra columns cannot cause name collisions. Nothing
else in the library depends on this package.
"""
