"""Named data quality rules, evaluated during the write that they validate."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from plumeworks.functions.columns import named


@dataclass(frozen=True)
class Expectation:
    """A SQL condition that every row should meet.

    A `warn` rule only counts the rows for which it is false. A `fail` rule blocks the whole load
    from being published unless it is true for every row.
    """

    name: str
    condition: str
    action: Literal["warn", "fail"] = "warn"

    @property
    def violated(self) -> str:
        """The SQL predicate that matches rows violating the rule."""
        return (
            f"({self.condition}) IS {'FALSE' if self.action == 'warn' else 'NOT TRUE'}"
        )


class ExpectationError(ValueError):
    """Raised when a load violates a `fail` rule and is not published."""

    def __init__(self, dataset: str, rule: str, n_violations: int, n_rows: int):
        super().__init__(f"{dataset}: {n_violations} of {n_rows} rows violate {rule}")
        self.dataset = dataset
        self.rule = rule
        self.n_violations = n_violations
        self.n_rows = n_rows


class ExpectationObserver:
    """Collects row and violation counts during a single write, without an extra pass."""

    def __init__(self, dataset: str, expectations: Sequence[Expectation] = ()):
        self._dataset = dataset
        self._expectations = expectations
        self._observation = Observation()
        violations = {rule.name: f"count_if({rule.violated})" for rule in expectations}
        self._figures = named(n_rows="count(*)", **violations)

    def watch(self, df: DataFrame) -> DataFrame:
        """Return `df` with an observation that collects the counts on its first action."""
        return df.observe(self._observation, *self._figures)

    def count(self, df: DataFrame) -> Mapping[str, int]:
        """Count rows and violations in a separate pass, for data that is not being written."""
        return df.agg(*self._figures).collect()[0].asDict()

    def verdict(self) -> Mapping[str, int]:
        """Return `n_rows` and each rule's violation count. Call this after the write.

        Raises `ExpectationError` if a `fail` rule was violated.
        """
        counts = self._observation.get
        for rule in self._expectations:
            if rule.action == "fail" and counts[rule.name]:
                raise ExpectationError(
                    self._dataset, rule.name, counts[rule.name], counts["n_rows"]
                )
        return counts


def expectation_report(
    df: DataFrame, dataset: str, expectations: Sequence[Expectation]
) -> DataFrame:
    """Return one row per rule, with the number of rows that pass, fail or evaluate to null."""
    outcomes = [
        F.struct(
            *named(
                dataset=F.lit(dataset),
                expectation=F.lit(rule.name),
                action=F.lit(rule.action),
                n_rows="count(*)",
                n_pass=f"count_if({rule.condition})",
                n_fail=f"count_if(NOT ({rule.condition}))",
                n_null=f"count_if(({rule.condition}) IS NULL)",
            )
        )
        for rule in expectations
    ]
    return df.agg(F.array(*outcomes).alias("outcomes")).selectExpr("inline(outcomes)")
