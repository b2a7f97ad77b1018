"""Readers and writers for the pipeline's tables, topics and notice streams."""
