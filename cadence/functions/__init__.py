"""Column expressions shared by the jobs (no DataFrames in, Columns out)."""
