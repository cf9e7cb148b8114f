"""Batch jobs that apply operators to stored tables. Each is safe to interrupt and rerun."""
