"""Column expressions and Arrow-batched helpers for text, CSV fields, payloads and gzip."""
