"""Structured Streaming jobs over landed line files.

Each job reads a streaming DataFrame of lines (``file_name``, ``line_no``,
``line``, for access lines also ``file_mtime``), for example
``spark.readStream.schema(...).option("maxFilesPerTrigger", n).parquet(landing)``,
which takes files in modification-time order. Progress and operator state are
checkpointed; every write is keyed by the micro-batch id and replaces its own
folder, so a batch replayed after a crash rewrites the same rows instead of
adding them a second time.
"""
