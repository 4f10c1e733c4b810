"""Structured Streaming jobs that keep warehouse tables up to date.

Each job takes a streaming DataFrame from any source and returns the running query. Checkpoints are stored in the
warehouse and each table records its last committed micro-batch, so a restart neither loses nor duplicates data.
"""
