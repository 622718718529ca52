"""Structured Streaming versions of the ingest and the running summaries.

Every job reads landed files as a stream (new files are new deliveries),
keeps its progress and state in a checkpoint folder below the shared work
folder, and writes to an idempotent sink, so a stopped job restarts where it
left off without losing or double counting anything. The ``run_*`` helpers
drain what is available (``availableNow``) and return the sink as a batch
DataFrame.
"""
