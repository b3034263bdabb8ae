"""Batch jobs. Each reads the previous stage's stored output and is safe to rerun."""
