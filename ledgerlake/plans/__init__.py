"""Jobs over the feed tables: the trade and account presets of the generic operators.

Every job takes `(spark, tables_dir, ...)`, where `tables_dir` is a folder holding the feed
tables as Parquet, and returns a DataFrame. Jobs that must write take a `warehouse` location
and default to a fresh folder under the shared checkpoint directory.
"""
