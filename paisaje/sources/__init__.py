"""Readers and writers: source tables, raw CSV batches, JDBC, warehouse store."""
