"""Sources and sinks: typed readers bound by column name, and writers."""

from ballpark.sources.readers import Tables, conform, read_optional, read_typed, table_path
from ballpark.sources.sinks import stored, write_csv, write_table

__all__ = ["Tables", "conform", "read_optional", "read_typed", "stored", "table_path",
           "write_csv", "write_table"]
