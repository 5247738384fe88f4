"""Apply an out-of-order change feed to a current-state table."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from plumeworks.functions.columns import all_not_null
from plumeworks.operators.series import Series
from plumeworks.operators.versions import latest_per_key
from plumeworks.session import run_jobs_concurrently
from plumeworks.sources.feeds import Feed
from plumeworks.storage.merging import append_partial_aggregates
from plumeworks.storage.tables import Table, TableSpec
from plumeworks.storage.warehouse import Warehouse

IS_DELETE = "operation <=> 'DELETE'"


@dataclass(frozen=True)
class ChangeFeed:
    """A CDC feed in which each row is either the full new state of one `key` or a delete.

    Changes are ordered by `changed_at`, then `sequence`, then the remaining columns, regardless
    of arrival order.
    """

    feed: Feed
    key: str
    sequence: str
    state_name: str

    @property
    def usable(self) -> str:
        """SQL predicate requiring a non-null key and `changed_at`."""
        return all_not_null(self.key, "changed_at")

    @property
    def order(self) -> list[str]:
        """The columns that order a key's changes, including tiebreakers."""
        leading_cols = ("changed_at", self.sequence)
        return [
            *leading_cols,
            *(
                name
                for name in self.feed.columns
                if name not in (self.key, *leading_cols)
            ),
        ]

    def last_changes(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each key, including deletes."""
        return latest_per_key(changes.filter(self.usable), [self.key], self.order)

    def current(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each key, excluding deleted keys."""
        return self.last_changes(changes).filter(f"NOT {IS_DELETE}")

    def timeline(self, changes: DataFrame) -> tuple[Series, DataFrame]:
        """Build a time series per key, keeping the last change for each `changed_at`."""
        valid_df = changes.filter(self.usable)
        series = Series.of(valid_df, [self.key], ["changed_at"])
        points = series.points(
            valid_df, change=f"max(struct({', '.join(self.order[1:])}))"
        )
        return series, points.select(*series.partition, "changed_at", "change.*")

    def kept_as(self, state_name: str) -> "ChangeFeed":
        """Return a copy of this feed that uses separate tables named after `state_name`."""
        return replace(self, state_name=state_name)

    def state_table(self, warehouse: Warehouse) -> Table:
        """Return the log table of each batch's latest changes.

        Deletes are kept as tombstones so that a late, older change cannot restore a deleted key.
        """
        comment = f"The last change to each {self.key} in each batch, deletes included"
        return warehouse.table(
            TableSpec(f"{self.state_name}_log", comment, listed=False)
        )

    def quarantine_table(self, warehouse: Warehouse) -> Table:
        """Return the quarantine table for changes with a null key or `changed_at`."""
        comment = f"Changes without {self.key} or changed_at"
        return warehouse.table(TableSpec(f"{self.state_name}_quarantine", comment))

    def apply(self, warehouse: Warehouse, changes: DataFrame, batch_id: int) -> None:
        """Merge one batch of changes into the stored state. Idempotent for a given batch.

        Only the batch's latest change per key is written. The current state is exposed as a SQL
        view named `state_name`.
        """
        state = self.state_table(warehouse)
        quarantine = self.quarantine_table(warehouse)
        run_jobs_concurrently(
            warehouse.spark,
            lambda: append_partial_aggregates(
                state, changes, self.last_changes, batch_id
            ),
            lambda: quarantine.append(changes.filter(f"NOT ({self.usable})"), batch_id),
        )
        warehouse.register(state, state.latest())
        latest_sql = f"""SELECT {self.key}, max(struct({", ".join(self.order)})) AS change
                     FROM {warehouse.qualified(state.spec.name)} GROUP BY {self.key}"""
        warehouse.create_view(
            TableSpec(self.state_name, f"The current state of each {self.key}"),
            f"SELECT {self.key}, change.* FROM ({latest_sql}) WHERE NOT change.{IS_DELETE}",
        )

    def stored_state(self, warehouse: Warehouse) -> DataFrame:
        """Read the latest stored change for each key, excluding deleted keys."""
        return self.current(self.state_table(warehouse).read())
