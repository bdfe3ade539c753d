"""Regimes: half-open month intervals between named structural breaks.

A regime list is one ordered source for both the label of every month and the
flag of the exact break months, so the two can never disagree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Regimes:
    """Label before the first break, then one (break month, label) per break."""

    first_label: str
    breaks: tuple[tuple[str, str], ...]

    def sorted_breaks(self) -> list[tuple[str, str]]:
        return sorted(self.breaks)

    @property
    def labels(self) -> list[str]:
        return [self.first_label] + [label for _, label in self.sorted_breaks()]

    @property
    def break_months(self) -> list[str]:
        return [month for month, _ in self.sorted_breaks()]

    def label(self, period: str | Column) -> Column:
        """Label of each month, comparing yyyy-MM text; a NULL month takes the last label."""
        p = F.col(period) if isinstance(period, str) else period
        edges = self.sorted_breaks()
        labels = self.labels
        expr = F.when(p < F.lit(edges[0][0]), F.lit(labels[0])) if edges else None
        if expr is None:
            return F.lit(self.first_label)
        for i in range(1, len(edges)):
            expr = expr.when(p < F.lit(edges[i][0]), F.lit(labels[i]))
        return expr.otherwise(F.lit(labels[-1]))

    def is_break(self, period: str | Column) -> Column:
        """True exactly in a break month, compared as text; false otherwise."""
        p = F.col(period) if isinstance(period, str) else period
        return F.coalesce(p.isin(self.break_months), F.lit(False))

    def expected_labels(self, max_period: Column, always: int = 2) -> Column:
        """Labels a table reaching ``max_period`` must hold, as an array.

        The first ``always`` labels are always expected; each later one once the
        covered months reach its break.
        """
        labels = self.labels
        parts = [F.lit(x) for x in labels[:always]]
        for month, label in self.sorted_breaks()[always - 1:]:
            parts.append(F.when(max_period >= F.lit(month), F.lit(label)))
        return F.filter(F.array(*parts), lambda x: x.isNotNull())


# Structural breaks of the oil production panel: the month each regime starts and its label.
PRODUCTION_REGIMES = Regimes(
    first_label="PRE_SANCTIONS",
    breaks=(
        ("2019-01", "POST_SANCTIONS"),
        ("2026-01", "POST_MADURO"),
        ("2026-03", "POST_HORMUZ"),
    ),
)
