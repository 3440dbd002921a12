"""Sources, seeds, views and the stored-table layouts."""

from stratum.sources.tables import (
    TableStore,
    seed_load,
    source_scan,
    table_rebuild,
    view_publish,
)

__all__ = ["TableStore", "source_scan", "seed_load", "table_rebuild", "view_publish"]
