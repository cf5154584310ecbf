"""Operators that turn a web crawl into training data for language models.

`language`     language identification
`quality`      text quality scoring with boosted trees
`licences`     licence statement detection
`exact`        exact deduplication of a document stream
`minhash`      near-duplicate detection
`winnowing`    text fingerprinting to locate shared passages
`mixing`       source mixing to target weights
`bpe`          BPE encoding and decoding
`chat`         formatting of reply trees as conversations
`warc`         web archive writing, normalisation and reading
`queries`      queries that apply the operators to the input tables

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Operators read only their
documented columns, so additional columns can have any name. Nothing else in the library depends on
this package.
"""
