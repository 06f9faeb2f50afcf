"""Ready-to-run reports over a folder of tables.

Every function here takes ``(spark, tables_dir)``, reads the tables it needs
from ``<tables_dir>/<name>.parquet`` and runs one report with its standard
arguments, returning a lazy DataFrame. Jobs that write tables put them in a
fresh folder below the session's shared checkpoint folder.
"""
