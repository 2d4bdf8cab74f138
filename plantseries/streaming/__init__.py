"""Structured Streaming jobs. Each run processes the available data, checkpoints its progress and stops."""
