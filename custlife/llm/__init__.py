"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``
and whatever other columns it has).  The functions named ``*_query`` read a
data folder and return the compact result of an operator over its whole
table; the others are the operators themselves.

* ``packing``        - fixed-length token sequences by harmonic classes
* ``token_counts``   - tokens attributed to the sections of a text
* ``mixing``         - source weights by temperature, realised as passes over each source
* ``secrets``        - credentials found by patterns and by tests of randomness
* ``sharding``       - equal shards by sampled splitters
* ``near_duplicates``- near-duplicate groups by b-bit MinHash
* ``licenses``       - license notices by an exact set-containment join
* ``quality``        - quality rules and a hashed n-gram likelihood ratio
* ``fingerprints``   - invertible sketches of a text's passages
* ``toxicity``       - a small convolutional text classifier
* ``conversation_trie`` - what conversations share from their first turn on
* ``divergence``     - how differently sources use the words of their language
* ``personal_data``  - personal data by exact form and by a trained character tagger (``tagger``)

``words``, ``tokens`` and ``tables`` are the helpers they share.
"""
