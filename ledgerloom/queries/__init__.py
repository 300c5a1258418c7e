"""Named queries. Each is a function that takes a SparkSession and the folder of input tables.

Queries that write output use a new folder in the session's shared scratch space, so they never
modify persistent state; the jobs in `plans` and `streaming` take an output folder instead. Queries
expressible in DuckDB SQL have a `.sql` file of the same name alongside them (see `statements`).
"""
