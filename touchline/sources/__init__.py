"""Where data comes from and goes to.

* `schemas`: declared schemas of the source tables and stored results.
* `tables`: reading the Parquet source tables (also in file order), views,
  and the shared checkpoint folder.
* `csv_io`: delimited-text readers and writers bound by header name.
* `ingest`: loading raw source files with quarantine of invalid rows.
"""
