"""Readers and writers for input tables, rating text files, result text files and job-maintained tables."""
