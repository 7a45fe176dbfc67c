"""Reusable operations on DataFrames and stored tables.

``joins``, ``ordered``, ``replay`` and ``graph`` are the building blocks that the other modules use to
handle data skew, where one tenant, shard or row holds a large share of the data.
"""
