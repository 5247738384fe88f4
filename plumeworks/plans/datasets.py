"""Table properties and publishing logic shared by the bronze, silver and gold layers."""

from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from plumeworks.operators.expectations import (
    ExpectationObserver,
    Expectation,
    ExpectationError,
)
from plumeworks.storage.tables import TableSpec, Version
from plumeworks.storage.warehouse import Warehouse

# Table properties: the layer, whether a full refresh may discard the table's incremental history,
# and whether the table is a change feed.
QUALITY = "quality"
RESET_ALLOWED = "pipelines.reset.allowed"
CHANGE_FEED = "pipelines.changeFeed"


@dataclass(frozen=True)
class Outcome:
    """The result of loading a dataset. `counts` holds the audit counts, or None on failure."""

    counts: Mapping[str, int] | None = None
    # The number of records that violated an id expectation.
    n_violations: int = 0

    @classmethod
    def refused(cls, error: Exception) -> "Outcome":
        """Create the outcome of a load that failed with `error`."""
        return cls(
            None, error.n_violations if isinstance(error, ExpectationError) else 0
        )

    @property
    def is_published(self) -> bool:
        """Whether the dataset is up to date."""
        return self.counts is not None

    @property
    def status(self) -> str:
        """PUBLISHED or FAILED."""
        return "PUBLISHED" if self.is_published else "FAILED"


@dataclass(frozen=True)
class TableLoad:
    """A pending table write. `expectations` are checked on `rows`, and `finish(rows)` is stored.

    `settled` rows are also included. See `Table.stage` for `settled` and `as_delivered`.
    """

    spec: TableSpec
    rows: DataFrame
    expectations: tuple[Expectation, ...] = ()
    finish: Callable[[DataFrame], DataFrame] = lambda df: df
    settled: DataFrame | None = None
    as_delivered: bool = False

    def publish(
        self,
        warehouse: Warehouse,
        notes: Mapping | None = None,
        before_publish: Callable[[], None] = lambda: None,
        batch: int | None = None,
        replacing: Collection[str] | None = None,
    ) -> Version:
        """Write, audit and publish, overwriting the whole table or the partitions in `replacing`.

        The version's notes store the audit counts for the whole table. If a `fail` expectation is
        violated or `before_publish` raises, readers continue to see the previous version.
        """
        table = warehouse.table(self.spec)
        observer = ExpectationObserver(self.spec.name, self.expectations)
        staged = table.stage(
            self.rows,
            replacing or None,
            lambda df: self.finish(observer.watch(df)),
            self.settled,
            self.as_delivered,
        )
        counts = Counter(observer.verdict())
        if replacing is not None and (latest_version := table.latest()):
            counts.update(latest_version.notes["counts"])
            if replacing:
                counts.subtract(observer.count(table.read(replacing)))
        before_publish()
        return table.publish(
            staged, replacing, batch, {**(notes or {}), "counts": dict(counts)}
        )

    def save(self, warehouse: Warehouse) -> DataFrame:
        """Publish a one-off result as an unpartitioned table and return the stored rows."""
        version = replace(self, spec=self.spec.in_one_piece()).publish(warehouse)
        return warehouse.table(self.spec).read(version=version)
