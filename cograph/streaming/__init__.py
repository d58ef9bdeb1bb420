"""Structured Streaming jobs that incrementally update stored tables.

Each job owns a directory containing its checkpoint and tables. When restarted on the same directory, it resumes
without losing or duplicating input. Late rows are never dropped, so no watermarks are used.
"""
