"""Structured Streaming versions of the incremental jobs.

Each job reads a folder of Parquet files as a stream, keeps its progress in
a checkpoint folder (so a restarted query resumes where it stopped) and
writes through ``foreachBatch`` with idempotent partition overwrites, or
through the exactly-once file sink.
"""
