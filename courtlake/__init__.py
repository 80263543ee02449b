"""courtlake: a basketball-season lake and dashboard engine on Spark.

Raw game logs, box scores and player profiles land as day-partitioned JSON
lines, are normalised into typed Parquet tables, joined into one
player-per-game table, published to a keyed serving table and queried by a
nine-panel dashboard with eight chained filter controls.

Sub-packages:

* ``functions``  -- column expressions (casts, dates, names, ids).
* ``operators``  -- DataFrame -> DataFrame building blocks: normalisers,
  joins, filters, aggregates, dashboard panels and data-quality reports.
* ``sources``    -- readers and writers: raw landing, lake tables,
  compaction, the serving table and keyed remote lookups.
* ``plans``      -- whole jobs that read input tables from a folder.
* ``streaming``  -- Structured Streaming versions of the refresh jobs.
"""

__version__ = "0.1.0"
