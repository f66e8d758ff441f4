"""Batch jobs that write to tables, topics or files and report run statistics."""
