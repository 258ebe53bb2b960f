"""Structured Streaming jobs.

Each job stores its tables and checkpoints under one output folder. It processes the available data and returns,
or keeps running if ``every`` sets a trigger interval. On restart, it resumes from its checkpoint.
"""
