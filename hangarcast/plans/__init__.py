"""Batch jobs that combine sources, operators and models, and write the results."""
