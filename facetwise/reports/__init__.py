"""Standard reports for a learning platform's data warehouse.

Usage records are aggregated to one row per key before being joined, so a content item or learner
with a large share of the records does not skew the join.
"""
