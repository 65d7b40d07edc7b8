"""Continuous versions of the jobs, on Structured Streaming.

Sinks are Spark's file sink (exactly-once through its commit log) or
``foreachBatch`` commits that are idempotent per micro-batch, and every query
keeps a checkpoint, so a stop and restart neither skips nor repeats a batch.
"""
