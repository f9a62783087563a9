"""Declarative quality rules, row labelling and table checks.

A rule set (``punctual.settings.TableRules``) becomes plain ``Column``
expressions. Each row is labelled with the rules it fails and a status:

* ``invalid`` - some rule is false; the row goes to quarantine;
* ``undecided`` - no rule is false, but a range or allowed-values rule met a
  null or non-numeric value, so its result is unknown; the row reaches
  neither silver nor quarantine;
* ``valid`` - every rule holds; the row goes to silver.

Checks count failures per rule in one aggregate over the table, so a table
is scanned once however many rules it has.
"""

from __future__ import annotations

from collections.abc import Callable

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from punctual.functions.numbers import as_number
from punctual.settings import TableRules

VALID, INVALID, UNDECIDED = "valid", "invalid", "undecided"


@dataclass(frozen=True)
class RuleCheck:
    """One evaluated rule: its name (``kind:column``), kind, column and test."""

    name: str
    kind: str
    column: str
    test: Column


def _value(df: DataFrame, column: str) -> Column:
    if column in df.columns:
        return F.col(column)
    return F.lit(None).cast("string")


def _number(df: DataFrame, column: str) -> Column:
    if column in df.columns:
        return as_number(column, df.schema[column].dataType)
    return F.lit(None).cast("double")


def rule_not_null(df: DataFrame, columns: tuple[str, ...] | list[str]) -> Column:
    """True when every listed column is non-null; empty strings pass. Never null."""
    test = F.lit(True)
    for c in columns:
        test = test & _value(df, c).isNotNull()
    return test


def rule_range(df: DataFrame, column: str, low: float, high: float) -> Column:
    """The value read as a double lies in ``[low, high]``; NaN is outside.

    Null when the value is null or not a number.
    """
    return _number(df, column).between(float(low), float(high))


def rule_allowed_values(df: DataFrame, column: str, values) -> Column:
    """The value read as a double equals one of ``values``, so ``'1.0'`` matches 1.

    Null when the value is null or not a number.
    """
    return _number(df, column).isin([float(v) for v in values])


def rule_checks(df: DataFrame, rules: TableRules) -> list[RuleCheck]:
    """The rules of a table as named tests, in rule order."""
    checks = [
        RuleCheck(f"not_null:{c}", "not_null", c, rule_not_null(df, [c])) for c in rules.not_null
    ]
    checks += [
        RuleCheck(f"range:{c}", "range", c, rule_range(df, c, lo, hi))
        for c, (lo, hi) in rules.ranges.items()
    ]
    checks += [
        RuleCheck(f"allowed_values:{c}", "allowed_values", c, rule_allowed_values(df, c, vals))
        for c, vals in rules.allowed.items()
    ]
    return checks


def failed_rules(checks: list[RuleCheck]) -> Column:
    """Array of the names of the rules that are false, in rule order."""
    if not checks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(~c.test, F.lit(c.name)) for c in checks]))


def rule_status(checks: list[RuleCheck]) -> Column:
    """``invalid`` if a rule is false, ``undecided`` if one is unknown, else ``valid``."""
    if not checks:
        return F.lit(VALID)
    any_false = F.lit(False)
    any_unknown = F.lit(False)
    for c in checks:
        any_false = any_false | F.coalesce(~c.test, F.lit(False))
        any_unknown = any_unknown | c.test.isNull()
    return F.when(any_false, INVALID).when(any_unknown, UNDECIDED).otherwise(VALID)


def label_rows(
    df: DataFrame,
    rules: TableRules,
    failed_col: str = "failed_rules",
    status_col: str = "status",
) -> DataFrame:
    """Add the failed rule names and the status of every row."""
    checks = rule_checks(df, rules)
    return df.withColumns({failed_col: failed_rules(checks), status_col: rule_status(checks)})


def quality_split(
    df: DataFrame, rules: TableRules, undecided_to_quarantine: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected); rejected rows carry ``failed_rules``.

    Undecided rows are dropped from both sides unless
    ``undecided_to_quarantine`` sends them to quarantine as well.
    """
    labelled = label_rows(df, rules, "failed_rules", "_status")
    valid = labelled.filter(F.col("_status") == VALID).drop("failed_rules", "_status")
    bad = [INVALID, UNDECIDED] if undecided_to_quarantine else [INVALID]
    rejected = labelled.filter(F.col("_status").isin(bad)).drop("_status")
    return valid, rejected


# One row per table and check: the quality report schema.
REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("check_name", StringType()),
        StructField("column_name", StringType()),
        StructField("failures", LongType()),
        StructField("passed", BooleanType()),
    ]
)


def check_expressions(df: DataFrame, rules: TableRules) -> list[tuple[str, str, Column]]:
    """(check name, column name, failure-count aggregate) for every configured check.

    ``not_null`` counts nulls; ``unique`` counts rows beyond one per key, with
    null keys equal; ``range`` and ``allowed_values`` count numbers that fail,
    not nulls or non-numeric text.
    """
    out: list[tuple[str, str, Column]] = []
    for c in rules.not_null:
        out.append(("not_null", c, F.count_if(_value(df, c).isNull())))
    if rules.key:
        key = F.struct(*[_value(df, k).alias(k) for k in rules.key])
        out.append(("unique", ",".join(rules.key), F.count(F.lit(1)) - F.count_distinct(key)))
    for c, (lo, hi) in rules.ranges.items():
        out.append(("range", c, F.count_if(~rule_range(df, c, lo, hi))))
    for c, vals in rules.allowed.items():
        out.append(("allowed_values", c, F.count_if(~rule_allowed_values(df, c, vals))))
    return out


def table_checks(df: DataFrame, table_name: str, rules: TableRules) -> DataFrame:
    """All checks of one table in a single aggregate, one output row per check."""
    exprs = check_expressions(df, rules)
    if not exprs:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    agg = df.agg(*[e.cast("long").alias(f"_f{i}") for i, (_, _, e) in enumerate(exprs)])
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(check).alias("check_name"),
                F.lit(column).alias("column_name"),
                F.col(f"_f{i}").alias("failures"),
                (F.col(f"_f{i}") == 0).alias("passed"),
            )
            for i, (check, column, _) in enumerate(exprs)
        ]
    )
    return agg.select(F.inline(rows))


class QualityReportError(RuntimeError):
    """Raised after every table was checked when some table's checks failed to run."""

    def __init__(self, failures: dict[str, str], report: DataFrame | None = None):
        super().__init__("quality checks failed for: " + ", ".join(sorted(failures)))
        self.failures = failures
        self.report = report


def quality_report(
    spark: SparkSession,
    tables: dict[str, DataFrame | Callable[[], DataFrame]],
    rules: dict[str, TableRules],
    raise_on_error: bool = True,
) -> DataFrame:
    """Run every configured check of every table; one row per table and check.

    A table may be given as a function that opens it, so that a missing one
    counts as a table whose checks cannot run.
    Each table is checked in one pass. A table whose checks cannot run does
    not stop the others; once all were tried, :class:`QualityReportError`
    is raised (carrying the report of the tables that worked) unless
    ``raise_on_error`` is false. The report is a small summary (a few rows
    per table), so it is materialised on the driver for storage.
    """
    rows = []
    failures: dict[str, str] = {}
    for name, df in tables.items():
        try:
            opened = df() if callable(df) else df
            rows.extend(table_checks(opened, name, rules[name]).collect())
        except Exception as exc:
            failures[name] = f"{type(exc).__name__}: {exc}"
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    if failures and raise_on_error:
        raise QualityReportError(failures, report)
    return report


def check_not_null(df: DataFrame, columns) -> DataFrame:
    """Null count and pass flag per column."""
    agg = df.agg(*[F.count_if(_value(df, c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_n{i}").alias("null_count"),
                (F.col(f"_n{i}") == 0).alias("passed"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return agg.select(F.inline(rows))


def check_unique(df: DataFrame, key) -> DataFrame:
    """Rows beyond one per key combination, nulls equal, and a pass flag."""
    k = F.struct(*[F.col(c) for c in key])
    return df.agg((F.count(F.lit(1)) - F.count_distinct(k)).alias("duplicates")).select(
        F.lit(",".join(key)).alias("key_columns"),
        F.col("duplicates"),
        (F.col("duplicates") == 0).alias("passed"),
    )


def check_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Count of numbers outside ``[low, high]`` (NaN included, nulls not) and a pass flag."""
    return df.agg(F.count_if(~rule_range(df, column, low, high)).alias("failures")).select(
        F.lit(column).alias("column_name"), "failures", (F.col("failures") == 0).alias("passed")
    )


def check_allowed_values(df: DataFrame, column: str, values) -> DataFrame:
    """Count of numbers outside the allowed set (nulls and text not counted) and a pass flag."""
    return df.agg(F.count_if(~rule_allowed_values(df, column, values)).alias("failures")).select(
        F.lit(column).alias("column_name"), "failures", (F.col("failures") == 0).alias("passed")
    )


def check_row_count(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Bronze and silver row counts; passes when silver is not empty."""
    b = bronze.select(F.lit(1).alias("_b"), F.lit(0).alias("_s"))
    s = silver.select(F.lit(0).alias("_b"), F.lit(1).alias("_s"))
    counts = b.unionByName(s).agg(
        F.coalesce(F.sum("_b"), F.lit(0)).cast("long").alias("bronze_rows"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("silver_rows"),
    )
    return counts.select("bronze_rows", "silver_rows", (F.col("silver_rows") > 0).alias("passed"))
