"""Batch jobs that load or maintain stored tables, with sources and targets as parameters."""
