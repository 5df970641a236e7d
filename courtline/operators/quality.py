"""Data-quality checks that return DataFrames instead of printing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.rates import PCT_COLUMNS, PER36_COLUMNS, per36_exprs, shooting_exprs
from courtline.operators.features import REQUIRED


class ContractViolation(ValueError):
    """Raised by a check in raising mode."""


def input_contract(clean: DataFrame, raising: bool = False) -> DataFrame:
    """``check, passed, detail`` for: not empty, and has season, game_id and player_team_abbr.

    In raising mode the first failed check raises instead.
    """
    spark = clean.sparkSession
    rows = [("not_empty", not clean.isEmpty(), "the clean table has no rows")]
    for c in REQUIRED:
        rows.append((f"has_{c}", c in clean.columns, f"column {c} is missing"))
    out = []
    for check, ok, msg in rows:
        if raising and not ok:
            raise ContractViolation(f"{check} failed: {msg}")
        out.append((check, ok, None if ok else msg))
    return spark.createDataFrame(out, "check string, passed boolean, detail string")


def verify_advanced_stats(clean: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Per derived metric: rows checked and rows whose stored value disagrees with a recomputation.

    A mismatch is exactly one side null, or both present and further apart
    than ``tolerance``. One pass over the table computes every metric.
    """
    have = set(clean.columns)
    exprs = {**shooting_exprs(available=have), **per36_exprs(available=have)}
    metrics = [m for m in (*PCT_COLUMNS, *[f"{c}_per36" for c in PER36_COLUMNS]) if m in have and m in exprs]

    def mismatch(m: str):
        stored, again = F.col(m), exprs[m]
        one_null = stored.isNull() != again.isNull()
        apart = stored.isNotNull() & again.isNotNull() & (F.abs(stored - again) > tolerance)
        return F.count_if(one_null | apart).alias(m)

    counts = clean.agg(F.count(F.lit(1)).alias("__rows"), *[mismatch(m) for m in metrics])
    return counts.unpivot(["__rows"], metrics, "metric", "mismatches").select(
        "metric", F.col("__rows").alias("rows_checked"), "mismatches")
