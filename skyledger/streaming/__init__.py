"""Structured Streaming jobs that process input files incrementally.

Each job takes a session, a data folder and an output folder, processes the files that have arrived
since its last run on that output folder, and returns its output table. If no output folder is
given, it starts from scratch in a new one under ``spark.checkpoint.dir``.
"""
