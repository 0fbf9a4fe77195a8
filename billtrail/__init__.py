"""billtrail: legislative bill tracking as Spark DataFrame jobs.

Landed bill documents and observation histories go in; current-state tables,
per-bill features, reports and data-quality checks come out.  Every job is a
function from DataFrames to a lazy DataFrame, so Catalyst plans the whole
chain from the Parquet scans to the final report.

Subpackages:

- ``functions``: column expressions (id cleaning, dates, names, links).
- ``sources``: readers for landed XML, JSON, CSV and Parquet inputs.
- ``operators``: reusable table operators (history merge, latest row or
  snapshot, roll-ups, co-authorship, data-quality checks, ordering).
- ``plans``: the current-state tables, features and reports built from them.
- ``sinks``: table writes, load audit and spreadsheet-ready text export.
- ``streaming``: the incremental author-history refresh as a stream.
- ``jobs``: each job as ``(spark, tables_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
