"""loglathe: batch and streaming analytics over raw log and dump lines, on Spark.

The library turns landed text (telecom access CSV, call and message records,
RADIUS accounting logs, forum XML dumps) into typed tables, summaries, joins,
nested documents, binned outputs and secondary indexes. Every operator is a
function from DataFrames to DataFrames built from Spark's own column
expressions, so Catalyst plans, prunes and pushes down the whole job.

Subpackages:

* ``functions`` - column expressions (CSV and XML field extraction, time
  parsing, full-match regex, tokenising).
* ``sources`` - readers and writers for text files, sequence files and tables.
* ``operators`` - reusable operators: filters, joins, nesting, summaries,
  ordering, binning, Bloom filters, secondary indexes, RADIUS sessions.
* ``plans`` - the domain jobs: each binds operators to the landed tables.
* ``streaming`` - Structured Streaming versions of the ingest and rollup jobs.
"""

__version__ = "0.1.0"
