"""Structured Streaming variants of the batch jobs.

Every stream reads delivered files with a fixed schema, keeps its source
offsets (and any state) in a checkpoint, and writes idempotently: either
through the exactly-once file sink, or from ``foreachBatch`` into outputs
keyed by batch id, so a replayed batch rewrites what it wrote before.
"""
