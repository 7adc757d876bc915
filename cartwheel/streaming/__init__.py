"""Structured Streaming versions of the staging, login, status and cart jobs.

Every job reads raw files as they land in a folder (``<landing>/<table>``),
keeps its progress in a checkpoint so a restart resumes without loss or
repeats, and writes to a sink whose final content equals the batch query over
the whole table, whatever order the rows arrived in.
"""
