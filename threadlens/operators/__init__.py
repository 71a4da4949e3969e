"""DataFrame operators: each takes DataFrames and column settings and returns a DataFrame."""
