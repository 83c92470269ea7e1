"""Change data capture and table replication on PySpark."""

from rowrelay.spec import ForeignKey, TableSpec

__all__ = ["ForeignKey", "TableSpec"]
