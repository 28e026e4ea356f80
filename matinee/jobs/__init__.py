"""Batch jobs that modify a warehouse. Each commits atomically and is safe to rerun."""
