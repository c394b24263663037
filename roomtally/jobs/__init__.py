"""Batch jobs that read from storage, transform and write back."""
