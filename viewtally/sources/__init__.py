"""Batch and streaming input readers, and the two table types that jobs write to."""
