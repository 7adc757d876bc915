"""Reading and writing shop tables: raw scans, appends, upserts, JDBC and ingest."""

from cartwheel.sources.raw import RAW_TABLE_NAMES, read_raw, read_raw_tables

__all__ = ["RAW_TABLE_NAMES", "read_raw", "read_raw_tables"]
