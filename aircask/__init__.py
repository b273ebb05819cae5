"""aircask: Spark jobs that ingest a partitioned archive of sensor files and replay them as records."""
