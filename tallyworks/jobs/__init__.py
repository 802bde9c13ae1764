"""Batch jobs. Each writes its results to an output directory and is safe to rerun."""
