"""Readers: tables, the raw archive, the object archive and the topic."""
from pinwheel.sources.objects import latest_objects, object_records, versions_of_day
from pinwheel.sources.tables import read_table

__all__ = [
    "latest_objects",
    "object_records",
    "read_table",
    "versions_of_day",
]
