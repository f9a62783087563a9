"""Bronze to silver: newest row per key, quality rules, silver and quarantine.

Cleaning a table is dedupe followed by rule labelling. Validation follows the
dedupe, so a bad newer version of a row hides a good older one, exactly as a
reader of the latest snapshot would see it. Rows are labelled once; silver
takes the valid ones, quarantine the invalid ones, and undecided rows (a range
or allowed-values rule met a null or non-numeric value) reach neither.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.operators.dedupe import dedupe_latest
from punctual.operators.quality import INVALID, UNDECIDED, VALID, label_rows
from punctual.settings import TableRules

FAILED_RULES = "failed_rules"
_STATUS = "_status"


@dataclass
class CleanResult:
    """Outputs of cleaning one table.

    ``labelled`` holds every deduped row with ``failed_rules`` and ``_status``;
    ``valid`` and ``rejected`` are filters of it. Persist ``labelled`` when
    more than one of them is written.
    """

    labelled: DataFrame
    valid: DataFrame
    rejected: DataFrame


def clean_table(bronze: DataFrame, rules: TableRules) -> CleanResult:
    """Dedupe ``bronze`` on the rule key, then label and split its rows."""
    deduped = dedupe_latest(bronze, rules.key)
    labelled = label_rows(deduped, rules, FAILED_RULES, _STATUS)
    valid = labelled.filter(F.col(_STATUS) == VALID).drop(FAILED_RULES, _STATUS)
    rejected = labelled.filter(F.col(_STATUS) == INVALID).drop(_STATUS)
    return CleanResult(labelled, valid, rejected)


def cleaned(bronze: DataFrame, rules: TableRules) -> DataFrame:
    """The silver rows of ``bronze``: newest per key and passing every rule."""
    return clean_table(bronze, rules).valid


def clean_counts(bronze: DataFrame, result: CleanResult) -> dict[str, int]:
    """Bronze, deduped, valid, quarantined and undecided row counts.

    Two aggregates: one over bronze and one over the labelled rows, each a
    single pass that returns one row.
    """
    bronze_rows = bronze.agg(F.count(F.lit(1))).first()[0]
    s = F.col(_STATUS)
    row = result.labelled.agg(
        F.count(F.lit(1)).alias("deduped"),
        F.count_if(s == VALID).alias("valid"),
        F.count_if(s == INVALID).alias("invalid"),
        F.count_if(s == UNDECIDED).alias("undecided"),
    ).first()
    return {
        "bronze_rows": bronze_rows,
        "deduped_rows": row["deduped"],
        "valid_rows": row["valid"],
        "quarantined_rows": row["invalid"],
        "undecided_rows": row["undecided"],
    }
