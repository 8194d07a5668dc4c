"""Sinks: the star schema on Parquet files or in a JDBC database."""

from clickstar.sinks.warehouse import JdbcWarehouse, ParquetWarehouse

__all__ = ["JdbcWarehouse", "ParquetWarehouse"]
