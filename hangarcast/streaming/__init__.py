"""Restartable Structured Streaming jobs that incrementally update means, labels and verdicts."""
