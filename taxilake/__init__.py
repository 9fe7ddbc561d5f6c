"""taxilake: a PySpark library that turns raw taxi-trip landing files into analysis tables.

Layers:

* ``sources``   - reading landing files and catalog tables, replacing tables safely.
* ``functions`` - column-level helpers (casts, parsing, durations, validity rules).
* ``operators`` - DataFrame-to-DataFrame building blocks (conform, union, summaries,
  duplicates, graph iterations, size-checked joins).
* ``plans``     - the jobs a user runs: bronze ingestion, silver conformance, gold reports,
  data-quality checks, incremental loads, graph and model jobs.
* ``streaming`` - Structured Streaming versions of ingestion, conformance and aggregates.

Everything is expressed with the DataFrame API so that Catalyst prunes columns, pushes the
silver filters into the Parquet scan and plans aggregates with map-side partial aggregation.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
