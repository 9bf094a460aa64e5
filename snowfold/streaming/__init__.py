"""Structured Streaming jobs: staging ingest, dimension upserts, running totals, fact appends.

Each job keeps its progress in a checkpoint folder, so it can be stopped and restarted at any
point. Sinks are idempotent per micro-batch: a batch writes one segment named after its epoch,
and a replayed epoch whose segment is already committed is skipped.
"""
