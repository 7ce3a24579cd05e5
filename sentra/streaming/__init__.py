"""Structured Streaming jobs: continuous embedding, record ingestion, log monitoring.

Each job reads a landing folder with a file stream source and keeps its progress
(and any state) in a checkpoint folder, so a stopped job restarts where it left
off. Sinks write one folder per micro-batch id with overwrite semantics, so a
batch replayed after a failure replaces its own earlier output instead of adding
to it.
"""
