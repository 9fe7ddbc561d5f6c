"""The jobs and reports a user runs.

* ``pipeline`` - landing files to bronze to silver, with summaries (full refresh).
* ``silver``   - the feed specs and the conform, union, zone-dimension and enrichment steps.
* ``gold``, ``quality``, ``estimates``, ``flows``, ``models`` - reports over conformed trips.
* ``loads``    - partitioned, monthly, keyed, quarantine and gold tables.
* ``steps``    - each single conform step applied alone to the raw tables.
* ``reports``  - every read-only report as ``fn(spark, tables_dir)``.
* ``sql``      - DuckDB reference SQL for the reports, used by the tests.
"""
