"""Batch jobs that connect operators to storage and add operational logging."""
