"""Readers for input tables and landing-zone files, and output stores for jobs."""
