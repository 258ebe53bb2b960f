"""Batch jobs that read input paths and produce results and tables. Every job is safe to interrupt and rerun."""
