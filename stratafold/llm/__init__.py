"""Text corpus preparation for language models: filtering, deduplication, scoring and archiving.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Other
columns pass through unchanged, unless overwritten by an output column of the same name.
"""
