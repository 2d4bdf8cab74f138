"""Restartable batch jobs that read inputs and write files or tables."""
