"""Whole jobs: ingest, replay, merge, and one function per query over a folder of tables."""
