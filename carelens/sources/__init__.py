"""Schemas, landing files and warehouse tables."""
from carelens.sources.tables import Warehouse, publish_tables, table_counts

__all__ = [
    "Warehouse",
    "table_counts",
]
