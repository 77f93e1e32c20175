"""Table-agnostic DataFrame transformations.

Any non-unique key may be skewed, so the operators pre-aggregate before shuffling, join through
``joins.lookup_join``, and split ordered work into bounded chunks with ``running`` and ``folding``.
"""
