"""Structured Streaming jobs that incrementally update stored tables.

Each job is a function that takes streams and returns a :class:`~marketloom.streaming.job.StreamJob`. Its
``run_<name>(spark, data_dir, output_dir=None)`` entry point processes all available data and returns the
stored result. Calling it again with the same ``output_dir`` resumes from the checkpoint.

Late data is never dropped, so no job uses a watermark. State is one small row per order, person,
review or update, and always comes from an aggregation, so Spark can partially aggregate before the shuffle.
"""
