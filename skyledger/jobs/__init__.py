"""Batch jobs that maintain tables and files under an output directory.

Each job takes a session, a data directory and an output directory, and returns its result. When
rerun with the same output directory, a job resumes from the state stored there. If none is given,
it writes to a new directory under ``spark.checkpoint.dir``.
"""
