"""Jobs of the pin pipeline, each a function of (spark, tables_folder) returning a DataFrame.

* `fields`  - one cleaning step or field rule over the archive, and the shared cleaning.
* `daily`   - the daily job, archive days from both stores, compaction, refiling, backfill.
* `ingest`  - posted bodies: the record-model check, accepted and rejected records.
* `topic`   - the topic export: parsing, checks, positions, lag, lateness, gaps, reconciliation.
* `reports` - data-quality and volume reports over the archive.
* `serving` - the serving table: repair, backfill, merge, append, batch and stream key diff.
* `streams` - the Structured Streaming jobs, run to the end of the exported topic.

`tables_folder` holds one Parquet table per name (`pin_archive.parquet`, ...).
Beside each job is its expected-result SQL for DuckDB where the result can be
stated exactly.
"""
