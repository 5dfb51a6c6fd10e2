"""Readers (Parquet tables, text shards, CSV, image files, streams) and
writers (tables, single-file text reports, replayable update logs)."""
