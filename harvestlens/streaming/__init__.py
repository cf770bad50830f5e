"""Structured Streaming jobs: continuous ingest, daily summaries and alerts.

Each job takes a streaming DataFrame, sink folders and a checkpoint folder and
returns the started query.  Restarting with the same checkpoint resumes after
the last committed micro-batch, so every row is reflected exactly once.
"""
