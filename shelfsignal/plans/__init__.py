"""Batch jobs that read inputs, transform them and write outputs."""
