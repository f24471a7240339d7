"""Stored tables, message topics and spool files: where the jobs read and write."""
