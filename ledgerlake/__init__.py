"""ledgerlake: auditable trade and account pipelines as Spark DataFrame jobs.

Layers follow the usual lakehouse shape: raw (bronze) feeds with lineage, refined (silver)
typed and deduplicated facts plus a type 2 account dimension, curated (gold) summaries and
reports, and reconciliation audit rows. Every operator maps DataFrames to a DataFrame and is
built from Spark's public API, so Catalyst plans and distributes all of the work.
"""

__version__ = "0.1.0"
