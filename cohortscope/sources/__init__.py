"""Sources: Parquet and JDBC readers of the five source tables."""

from cohortscope.sources.tables import SchemaMismatch, Sources, conform, read_sources, read_table

__all__ = ["SchemaMismatch", "Sources", "conform", "read_sources", "read_table"]
