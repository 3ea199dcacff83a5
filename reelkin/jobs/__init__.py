"""Batch jobs. Each publishes its result as a new version, so it is safe to stop and rerun."""
