"""Query plan helpers for skew handling and fault tolerance: materialization, salting and range slicing."""
