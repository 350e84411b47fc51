"""Readers and writers for sensor folders, databases, Parquet tables and the training set."""
