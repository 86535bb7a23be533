"""Batch jobs over the public records. Each takes a session and the folder that holds the input tables."""
