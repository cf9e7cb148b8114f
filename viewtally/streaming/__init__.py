"""Structured Streaming jobs.

Unless it uses a watermark, a job produces the same tables regardless of input order, micro-batch
boundaries and the number of restarts.
"""
