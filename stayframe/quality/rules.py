"""Data quality check types and their evaluation against a relation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from stayframe.frames import union_all
from stayframe.models.rentals import Rentals
from stayframe.operators import checks
from stayframe.operators.spans import find_span_conflicts


@dataclass(frozen=True)
class Check:
    """A data quality check on one relation.

    A row-level check sets the SQL predicate ``fails_when``. All of a relation's predicates are
    evaluated in one scan, counting failing rows or, with ``by_value``, distinct failing values.
    Other checks provide ``violations``; each row it returns adds ``weight`` to the failure count.
    """

    kind: str
    columns: tuple[str, ...]
    severity: str = "error"
    on_key: bool = False
    fails_when: str | None = None
    by_value: bool = False
    violations: Callable[[DataFrame, Rentals], DataFrame] | None = None
    weight: str = "1"

    @property
    def subject(self) -> str:
        """The subject shown in reports: the column name, or ``key`` for key checks."""
        return "key" if self.on_key else self.columns[0]

    @property
    def label(self) -> str:
        """The check type, followed by the column names for multi-column checks."""
        return (
            self.kind
            if len(self.columns) == 1
            else f"{self.kind}({', '.join(self.columns)})"
        )


def not_null(*columns: str) -> list[Check]:
    """Check that each column contains no nulls."""
    return [
        Check("not_null", (column,), fails_when=f"{column} IS NULL")
        for column in columns
    ]


def expression(column: str, predicate: str) -> Check:
    """Check that a SQL predicate on the column is never false."""
    return Check("expression", (column,), fails_when=f"NOT ({predicate})")


def unique(*key: str, where: str = "true") -> Check:
    """Check that the key is unique among rows matching ``where``. Counts duplicate keys."""
    return Check(
        "unique",
        key,
        on_key=True,
        violations=lambda df, _: checks.find_duplicate_keys(df.filter(where), key),
    )


def accepted_values(column: str, values: Sequence[str | bool]) -> Check:
    """Check that the column contains only ``values`` or null. Counts distinct invalid values."""
    is_invalid = f"{column} NOT IN ({', '.join(map(repr, values))})"
    return Check("accepted_values", (column,), fails_when=is_invalid, by_value=True)


def relationships(column: str, parent: str, severity: str = "error") -> Check:
    """Check referential integrity against the same column of ``parent``. Counts orphan rows."""
    return Check(
        "relationships",
        (column,),
        severity,
        violations=lambda df, rentals: checks.find_orphan_keys(
            df, rentals[parent], column
        ),
        weight="failing_rows",
    )


def no_overlap(*key: str) -> Check:
    """Check that no span of a key is inverted or overlaps the previous one. Counts spans."""
    return Check(
        "no_overlap",
        (*key, "valid_from", "valid_to"),
        on_key=True,
        violations=lambda df, _: find_span_conflicts(df, key),
    )


def evaluate_checks(
    df: DataFrame, rules: Sequence[Check], rentals: Rentals
) -> DataFrame:
    """Return one row per check, with its ``failures`` and a ``status`` of pass, warn or error."""
    result_dfs = [
        rule.violations(df, rentals).agg(
            array(_build_check_result(rule, F.sum(expr(rule.weight))))
        )
        for rule in rules
        if rule.violations
    ]
    row_level_aggs = [
        _build_check_result(rule, _count_failing_rows(rule))
        for rule in rules
        if rule.fails_when
    ]
    if row_level_aggs:
        result_dfs.append(df.agg(array(*row_level_aggs)))

    results = union_all(result.toDF("checks") for result in result_dfs).select(
        inline("checks")
    )
    status = when(col("failures") == 0, "pass").otherwise(col("severity"))
    return results.withColumn("status", status)


def _count_failing_rows(rule: Check) -> Column:
    if rule.by_value:
        return count_distinct(when(expr(rule.fails_when), col(rule.subject)))
    return count_if(expr(rule.fails_when))


def _build_check_result(rule: Check, failure_count: Column) -> Column:
    return struct(
        lit(rule.kind).alias("kind"),
        lit(rule.subject).alias("subject"),
        lit(rule.severity).alias("severity"),
        coalesce(failure_count, lit(0)).alias("failures"),
    )
