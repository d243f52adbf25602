"""Operators that turn a document corpus into training data for language models.

- ``quality``: factorisation-machine quality classifier
- ``simhash``: near-duplicate classes by SimHash and a binary-trie self-join
- ``entities``: personal data found by patterns and a skip-chain random field
- ``mixing``: sources repeated to target weights by Poisson replication
- ``packing``: documents packed into fixed-length token sequences
- ``weighted_minhash``: document fingerprints by consistent weighted sampling
- ``urls``: URL filter by domain rules and a character language model
- ``licenses``: licence notices recognised from their sentences
- ``threads``: quoted e-mail threads linked and formatted as conversations
- ``vectors``: approximate nearest neighbours on a neighbour graph
- ``infilling``: documents rearranged for fill-in-the-middle training
- ``token_counts``: token counts of documents of any length
- ``repair``: conversations repaired to well-formed ones at the least cost

Every operator takes and returns DataFrames. Those that read their input more
than once, or number their rows, store intermediate tables in the shared
checkpoint folder, so a lost executor never forces a different answer.
"""
