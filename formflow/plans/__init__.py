"""Batch jobs for polling, ingestion, transformation, loads, exports and repairs."""
