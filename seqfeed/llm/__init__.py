"""Operators that turn a raw text corpus into training data for language models.

They filter, deduplicate, score, decontaminate, pack and archive documents. All handle edge cases
as described in :mod:`seqfeed.llm.corpus`. Nothing else in ``seqfeed`` depends on this package.
"""
