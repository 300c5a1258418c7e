"""Readers and writers for input and result tables on any file system that Spark supports."""
