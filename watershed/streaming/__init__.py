"""Structured Streaming loaders and upserts over landed folders.

Every query keeps its progress in a checkpoint folder, so a stopped query
resumes where it left off, and every sink is idempotent per micro-batch:
a batch replayed after a failure writes nothing twice.
"""
