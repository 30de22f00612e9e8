"""Prepare text corpora for language-model training: filter, deduplicate, scrub, pack and shard.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Nothing else in
the library depends on this package.
"""
