"""Batch jobs that read their inputs, write their outputs and report their results."""
