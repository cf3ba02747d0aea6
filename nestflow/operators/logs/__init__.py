"""Parsing, reporting and machine learning for the platform's job logs."""
