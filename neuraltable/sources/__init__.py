"""Readers and writers: Parquet tables, sample CSV files, the model store and training state."""
