"""Sources and sinks: Parquet store tables, CSV interchange files, the landing
table and JDBC stores."""

from marketlens.sources.tables import STORE_TABLES, Tables, read_table, table_path

__all__ = ["STORE_TABLES", "Tables", "read_table", "table_path"]
