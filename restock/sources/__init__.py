"""Readers and writers: lake tables, JDBC, sales CSV files and the model store."""
