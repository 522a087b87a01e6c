"""A persisted copy of the raw catalogue, updated by merging in the change feed."""

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.plans.maintenance.changes import (
    VERSIONS,
    filter_unapplied_changes,
    get_upsert_rows,
)
from starmart.runtime.scratch import Workspace
from starmart.sources.layered import LayeredTableStore, TableSpec

TABLES = {
    "versions": VERSIONS,
    "catalog": TableSpec(schemas.CATALOG_SCHEMA, ("show_id",), replaced_by="versions"),
    "unidentified": TableSpec(schemas.CHANGES_SCHEMA, ("change_id",)),
}


class StoredCatalog:
    """A catalogue persisted in a folder. Seeding and merging are idempotent and safe to retry after a failure."""

    def __init__(self, spark: SparkSession, folder: str):
        self._tables = LayeredTableStore(spark, folder, TABLES)

    def seed(self, raw: DataFrame) -> None:
        """Write the initial catalogue if the store is empty."""
        if self._tables.is_empty():
            self._tables.commit({"catalog": raw})

    def merge(self, changes: DataFrame) -> None:
        """Upsert or delete the rows of each changed title, and quarantine changes with a null `show_id`."""
        with Workspace(self._tables.spark, "merge") as workspace:
            pending_changes = workspace.save(
                filter_unapplied_changes(changes, self._tables.read("versions"))
            )
            unidentified = changes.filter("show_id IS NULL").distinct()
            self._tables.commit(
                {
                    "versions": pending_changes,
                    "catalog": get_upsert_rows(pending_changes),
                    "unidentified": unidentified,
                }
            )

    def compact(self) -> None:
        """Compact all merged batches into the base tables. After large merges this avoids a join on every read."""
        self._tables.compact()

    def rows(self) -> DataFrame:
        """Return the current catalogue."""
        return self._tables.read("catalog")

    def unidentified_changes(self) -> DataFrame:
        """Return the changes that were quarantined because their `show_id` is null."""
        return self._tables.read("unidentified")
