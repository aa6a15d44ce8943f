"""Readers for delimited text inputs and sinks for the jobs' text outputs."""
