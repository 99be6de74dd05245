"""DataFrame operators.  Each takes DataFrames and column names and returns a DataFrame
(or, for fits, a small result bounded by columns, groups or clusters)."""
