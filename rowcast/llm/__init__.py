"""Prepare text corpora for training language models: filter, deduplicate, tokenise and pack.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, operators treat null text as empty, drop rows with a null id, deduplicate rows by id
(see ``corpus.deduplicate_by_key``), and ignore all other columns regardless of name.
"""
