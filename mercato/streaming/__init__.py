"""Structured Streaming jobs over order and order-line exports arriving as files.

Every query has a checkpoint, so a stopped job resumes where it left off and neither
loses nor repeats input.  Sinks are either Spark's exactly-once file sink or
``foreachBatch`` writers whose every write is keyed by the micro-batch id (a replayed
batch overwrites its own output instead of adding to it).
"""
