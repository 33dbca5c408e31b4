"""Corpus preparation for language model training: filtering, deduplication, scoring, packing and storage.

Document operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Other columns are passed
through or ignored; any that share a name with an output column are overwritten. Null text is treated as empty, text
is never truncated, and empty input produces no rows.
"""
