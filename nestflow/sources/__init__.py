"""Readers that turn APIs, files, databases and stored tables into DataFrames."""
