"""Batch jobs that read from input paths and write outputs to storage. Each is safe to rerun."""
