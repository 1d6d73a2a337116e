"""Reading and writing the tables the jobs exchange."""

from custodia.sources.tables import (
    checkpoint_dir,
    cut_lineage,
    read_table,
    shared_dir,
    table_path,
    write_table,
)

__all__ = ["checkpoint_dir", "cut_lineage", "read_table", "shared_dir", "table_path", "write_table"]
