"""Structured Streaming jobs: CSV conversion driven by arrival events, late readings
flagged as they arrive, and per-device statistics kept in streaming state.

Every job takes a streaming DataFrame, writes through ``foreachBatch`` into
folders keyed so that a replayed micro-batch rewrites exactly what it wrote before,
and keeps its progress in a checkpoint folder, so a stop and restart neither loses
nor repeats rows.
"""
