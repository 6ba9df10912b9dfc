"""Analyses. Each is a function that takes input tables and returns a DataFrame without publishing any output.

Each analysis has a ``run_<name>(spark, data_dir)`` entry point that runs it on a directory of raw Parquet tables.
"""
