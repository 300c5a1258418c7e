"""Structured Streaming jobs that keep results up to date between calibrations.

Ledger owners may record expenses months late, and all late-arriving rows must still be counted. The
jobs therefore set no watermark and rely on aggregation to keep state small. Each job stores its
table and checkpoint in its own subdirectory of the output directory, and resumes from there with
exactly-once semantics.
"""
