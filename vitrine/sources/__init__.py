"""Readers and writers for the catalog tables, seed files, rule files and exports."""

from vitrine.sources.tables import (
    append_rows,
    read_products_jdbc,
    read_seeds,
    read_table,
    write_snapshot,
)

__all__ = ["append_rows", "read_products_jdbc", "read_seeds", "read_table", "write_snapshot"]
