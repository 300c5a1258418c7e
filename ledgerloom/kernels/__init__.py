"""Iterative and matrix algorithms that have no built-in Spark equivalent.

They run inside tasks, on arrays that the operators have already aggregated and partitioned.
"""
