"""loglens: PySpark jobs for gateway traffic logs, scores, exam sheets, friendship
graphs, movie ratings, file-tree inventories, configuration changes and node
membership.

Every job is a lazy DataFrame plan built from Spark's public API. Subpackages:

- ``functions``: column expressions (record parsing, UTC time helpers, buckets).
- ``sources``: readers for delimited text and sinks that write text outputs.
- ``operators``: reusable DataFrame -> DataFrame operators.
- ``plans``: one function per job, taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
