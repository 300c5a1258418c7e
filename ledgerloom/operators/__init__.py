"""DataFrame transformations that process all ledgers at once, each independently of the others.

Data can be heavily skewed by ledger, so no operator collects all of a ledger's rows in one task.
Rows are first aggregated or split into blocks (see `skew`). A task may hold a ledger's full
calendar, whose size is bounded by the range of parseable years regardless of the row count.
"""
