"""marketlens: daily market-data analytics on Spark.

Loads and checks price bars, keeps a star schema with idempotent and
incremental loads, computes technical indicators and rolling returns, and
answers symbol, sector and screening questions with per-login row filtering.
Every operator is a ``DataFrame -> DataFrame`` function that scales by symbol
and by date; ``marketlens.plans`` wires them to a folder of Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "modeling"]
