"""Batch jobs. Each takes a session and an input path, and returns its result as a DataFrame."""
