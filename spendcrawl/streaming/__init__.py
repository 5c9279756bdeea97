"""Structured Streaming versions of the staging, card and count jobs.

Each job reads a table as a stream of landing files, keeps its progress and
state in a checkpoint folder and writes to a sink that survives restarts:
appended rows go to a file sink (exactly once per input file), per-key current
values are recomputed from checkpointed aggregation state and written whole on
each trigger.
"""
