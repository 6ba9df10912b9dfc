"""Batch jobs that write files, tables or both.

Each ``run_<name>(spark, data_dir, output_dir=None)`` job reads from a directory of raw Parquet tables.
If ``output_dir`` is omitted, it writes to a new directory in the cluster's shared storage.
"""
