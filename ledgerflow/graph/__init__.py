"""Graph algorithms on the network of accounts and payments.

Iterative jobs checkpoint every iteration to shared storage, which truncates lineage and tolerates
executor loss. The edges of a high-degree account are reduced by map-side aggregation and
distributed across all tasks in joins.
"""
