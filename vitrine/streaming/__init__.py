"""Incremental jobs on Structured Streaming.

Each job reads a landing table as a stream with a declared schema, keeps its
progress in a checkpoint folder, and writes every micro-batch as a delta
folder named by its batch id. A replayed batch is written again beside its first
attempt and a log of writes says which one counts, so writes are idempotent;
readers take the latest delta per key (merge on read).
"""
