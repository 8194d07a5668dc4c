"""Sources: broker topics (stream or stored log), Parquet tables, JDBC tables."""

from clickstar.sources.broker import read_broker_log, read_event_stream
from clickstar.sources.tables import read_table

__all__ = ["read_broker_log", "read_event_stream", "read_table"]
