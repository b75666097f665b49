"""Sources: typed table scans, raw sanction snapshots and validated loaders."""

from tendertrace.sources.sanctions import read_sanction_snapshots
from tendertrace.sources.tables import Tables, read_jdbc_table, read_table, table_path, tables

__all__ = ["Tables", "read_jdbc_table", "read_sanction_snapshots", "read_table", "table_path", "tables"]
