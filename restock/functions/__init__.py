"""Column expressions shared by the jobs: date parsing, metrics, text matching."""
