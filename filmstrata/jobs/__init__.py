"""Batch jobs that read and write warehouse tables."""
