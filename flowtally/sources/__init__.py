"""Sources and sinks: raw delivery tables, watched folders and report writers."""

from flowtally.sources.tables import DeliveryTables, read_table

__all__ = ["DeliveryTables", "read_table"]
