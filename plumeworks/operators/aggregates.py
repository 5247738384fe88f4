"""Aggregates with mergeable partial results, so that a group can be split across tasks."""

from dataclasses import dataclass
from typing import ClassVar


@dataclass(frozen=True)
class Aggregate:
    """A SQL aggregate over the expression `of`. Ignores nulls and yields null for empty input."""

    of: str
    function: ClassVar[str]
    pairwise: ClassVar[str]

    def sql(self, weight_col: str | None = None) -> str:
        """Return the aggregate SQL, counting each row `weight_col` times if given."""
        return f"{self.function}({self.of})"

    def merge(self, partial: str) -> str:
        """Return SQL that aggregates a column of partial results."""
        return f"{self.function}({partial})"

    def combine(self, left: str, right: str) -> str:
        """Return SQL that combines two partial results in the same row."""
        return self.pairwise.format(left, right)


class Sum(Aggregate):
    function = "sum"
    pairwise = "coalesce({0} + {1}, {0}, {1})"

    def sql(self, weight_col: str | None = None) -> str:
        return f"sum(({self.of}) * {weight_col})" if weight_col else super().sql()


class Max(Aggregate):
    function = "max"
    pairwise = "greatest({0}, {1})"


class Min(Aggregate):
    function = "min"
    pairwise = "least({0}, {1})"
