"""Structured Streaming jobs.

Each job reads a folder of Parquet files as a stream (new files are new input),
keeps its progress and state in a checkpoint folder, and can be stopped and
started again from that folder without losing or repeating input. Runs use the
``availableNow`` trigger: everything present is processed in bounded batches,
then the query stops.
"""
