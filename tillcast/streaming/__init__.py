"""Structured Streaming jobs that read from file sources.

Each `start_*` function returns the running query. When restarted with the same directories, a job resumes from its
checkpoint without losing or duplicating input.
"""
