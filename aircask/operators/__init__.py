"""DataFrame-to-DataFrame steps of the ingest and the replay."""
