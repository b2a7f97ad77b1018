"""Structured Streaming jobs: capture, curation into the lake, partition markers,
notice deduplication, the folder stability wait, and folder loads.

Every query keeps its progress in a checkpoint folder, so a restart neither
loses nor repeats output. File sinks are exactly-once; jobs that write with
``foreachBatch`` make each batch's output replace itself when re-run.
"""
