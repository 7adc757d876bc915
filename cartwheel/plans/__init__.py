"""Pipelines that read and write tables: warehouse refresh, snapshot backfill and
upsert, raw ingest, the daily status job and the whole nightly run."""
