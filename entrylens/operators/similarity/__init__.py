"""Similarity search without materializing all pairs.

``routing`` uses shared terms and score bounds to decide which vectors must be compared. ``tiles`` shuffles them into
groups of bounded size. ``kernels`` and ``counting`` reduce each group to a few rows per query. ``search``,
``percentiles``, ``gating`` and ``points`` merge those rows into results.

``hubs`` prunes pairs that share only a pool's most frequent term. ``triangles`` scores each pair once for both
directions and all its pools. ``descent`` is the approximate search, and ``audits`` checks it against its quality
targets. ``packing`` compresses the long vectors that this search replicates.

Rows are compared only within their ``pool``, such as a facet. Rows with the same ``bag`` have the same vector. A
``cell`` is a join key that co-locates queries and index rows of a pool.
"""
