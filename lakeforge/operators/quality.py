"""Data-quality checks fused into one aggregation per table.

A check is a name plus a boolean Column that is true for a failing row.  All row-level
checks of a table are evaluated in a single ``agg`` of ``count_if`` expressions (one
scan), then reshaped to one row per check.  Nulls fail only the null checks: every other
check treats a null value as passing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.timestamps import strict_datetime_text


class QualityGateError(RuntimeError):
    """Raised after a gate has recorded its results and at least one check failed; ``results``
    holds the recorded rows where there are any."""

    def __init__(self, message: str, results: DataFrame | None = None) -> None:
        super().__init__(message)
        self.results = results


@dataclass(frozen=True)
class Check:
    name: str
    failed: Column
    labels: tuple[tuple[str, object], ...] = ()


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_match(pattern: str) -> str:
    """Anchor a Java regular expression to the whole value (``$`` would allow a final
    line break)."""
    return f"^(?:{pattern})\\z"


def not_null(name: str, c: Column | str, **labels) -> Check:
    return Check(name, _c(c).isNull(), tuple(labels.items()))


def in_range(name: str, c: Column | str, low, high, **labels) -> Check:
    c = _c(c)
    return Check(name, c.isNotNull() & ~c.between(F.lit(low), F.lit(high)), tuple(labels.items()))


def matches(name: str, c: Column | str, pattern: str, **labels) -> Check:
    c = _c(c)
    return Check(name, c.isNotNull() & ~c.rlike(full_match(pattern)), tuple(labels.items()))


def allowed_values(name: str, c: Column | str, values: Iterable[str], **labels) -> Check:
    c = _c(c)
    return Check(name, c.isNotNull() & ~c.isin(list(values)), tuple(labels.items()))


def datetime_text(name: str, c: Column | str, **labels) -> Check:
    """Text must be a real instant in exactly ``yyyy-MM-dd HH:mm:ss`` (no trimming)."""
    c = _c(c)
    return Check(name, c.isNotNull() & strict_datetime_text(c).isNull(), tuple(labels.items()))


def rule(name: str, predicate: Column, **labels) -> Check:
    """A business rule; rows where the predicate is null (a side is missing) pass."""
    return Check(name, F.coalesce(~predicate, F.lit(False)), tuple(labels.items()))


def run_checks(df: DataFrame, checks: Sequence[Check], unique_key: Sequence[str] = (),
               unique_name: str = "unique") -> DataFrame:
    """Evaluate all checks in one pass: (labels..., check_name, checked_rows, failed_rows).

    With ``unique_key``, a uniqueness check is added whose failed rows are the rows whose
    key occurs more than once; the row checks are then pre-aggregated per key and summed,
    which keeps the whole suite a single (map-side combined) aggregation.
    """
    checks = list(checks)
    if unique_key:
        per_key = df.groupBy(*unique_key).agg(
            F.count("*").alias("_n"), *[F.count_if(c.failed).alias(f"f{i}") for i, c in enumerate(checks)])
        row = per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("checked_rows"),
                          *[F.coalesce(F.sum(f"f{i}"), F.lit(0)).cast("bigint").alias(f"f{i}")
                            for i in range(len(checks))],
                          F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                          .cast("bigint").alias(f"f{len(checks)}"))
        checks.append(Check(unique_name, F.lit(False)))
    else:
        row = df.agg(F.count("*").alias("checked_rows"),
                     *[F.count_if(c.failed).alias(f"f{i}") for i, c in enumerate(checks)])
    label_names = list(dict.fromkeys(k for c in checks for k, _ in c.labels))
    entries = []
    for i, c in enumerate(checks):
        labels = dict(c.labels)
        vals = [f"CAST({_sql_literal(labels.get(k))} AS STRING)" for k in label_names]
        entries.append(", ".join([*vals, _sql_literal(c.name), f"`f{i}`"]))
    cols = ", ".join([*label_names, "check_name", "failed_rows"])
    out = row.selectExpr("checked_rows", f"stack({len(checks)}, {', '.join(entries)}) AS ({cols})")
    return out.select(*label_names, "check_name", "checked_rows",
                      F.col("failed_rows").cast("bigint").alias("failed_rows"))


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def reference_check(df: DataFrame, column: str, parent: DataFrame, value: Callable[[str], Column] = F.col) -> DataFrame:
    """One row (check_name, checked_rows, failed_rows): rows of ``df`` whose ``column`` is not
    null and absent from the column of that name in ``parent``; ``value`` cleans both sides.

    Rows are counted per value before the join, so a value held by many rows is joined once.
    """
    counted = df.groupBy(value(column).alias("_value")).agg(F.count("*").alias("_n"))
    known = parent.select(value(column).alias("_value"), F.lit(True).alias("_known")).distinct()
    missing = F.col("_value").isNotNull() & F.col("_known").isNull()
    return counted.join(known, "_value", "left").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("checked_rows"),
        F.coalesce(F.sum(F.when(missing, F.col("_n"))), F.lit(0)).cast("bigint").alias("failed_rows")).select(
        F.lit(f"{column}_exists").alias("check_name"), "checked_rows", "failed_rows")


def duplicated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row count and whether all those
    rows are equal in every column (nulls equal).

    Equality is tested as ``min(row) <=> max(row)`` so the aggregation stays partial
    (map-side combinable) even for a key that holds a large share of the table.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    grouped = df.groupBy(*keys).agg(F.count("*").alias("row_count"),
                                    F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return (grouped.where(F.col("row_count") > 1)
                   .select(*keys, "row_count", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def repeated_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One-row frame: ``failed_rows`` = rows whose key occurs more than once."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                      .cast("bigint").alias("failed_rows"))


def reconcile_counts(source: DataFrame, landed: DataFrame, by: Column, by_name: str) -> DataFrame:
    """Row counts per group on both sides, full outer joined; missing sides count 0."""
    s = source.groupBy(by.alias(by_name)).agg(F.count("*").alias("source_rows"))
    t = landed.groupBy(by.alias(by_name)).agg(F.count("*").alias("landed_rows"))
    j = s.join(t, on=by_name, how="full_outer")
    src = F.coalesce("source_rows", F.lit(0)).cast("bigint")
    dst = F.coalesce("landed_rows", F.lit(0)).cast("bigint")
    return j.select(by_name, src.alias("source_rows"), dst.alias("landed_rows"),
                    (src - dst).alias("difference"), (src == dst).alias("matched"))


def batch_growth(df: DataFrame, batch: Column, batch_name: str) -> DataFrame:
    """Rows per batch and whether each batch holds strictly more rows than the one before.

    The window runs over the per-batch counts (one row per batch date), not over rows.
    """
    from pyspark.sql import Window
    counts = df.groupBy(batch.alias(batch_name)).agg(F.count("*").alias("row_count"))
    prev = F.lag("row_count").over(Window.orderBy(batch_name))
    return (counts.withColumn("previous_count", prev)
                  .withColumn("passed", F.col("previous_count").isNull()
                              | (F.col("row_count") > F.col("previous_count")))
                  .orderBy(batch_name))


def freshness(df: DataFrame, ts: str, as_of: Column, max_age_hours: int) -> DataFrame:
    """Newest ``ts``, whole hours from it to ``as_of`` (rounded down) and whether that
    age is within ``max_age_hours``; an empty table fails."""
    newest = df.agg(F.max(ts).alias("newest_at"))
    micros = F.timestamp_diff("MICROSECOND", F.col("newest_at"), as_of)
    age = F.floor(micros / F.lit(3_600_000_000)).cast("bigint")
    return newest.select("newest_at", age.alias("age_hours"),
                         F.coalesce(age <= F.lit(max_age_hours), F.lit(False)).alias("passed"))


def schema_report(df: DataFrame, contract: Sequence[tuple[str, str]]) -> DataFrame:
    """Columns missing from, extra to or typed differently from a contract.

    ``failed_rows`` counts, for a text column the contract types as timestamp, the
    non-null values that are not a real ``yyyy-MM-dd HH:mm:ss`` instant; else 0.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    expected = dict(contract)
    names = list(expected) + [n for n in actual if n not in expected]
    counted = [n for n in names if expected.get(n) in ("timestamp", "timestamp_ntz")
               and actual.get(n) == "string"]
    counts = df.agg(F.count("*").alias("_rows"),
                    *[F.count_if(F.col(n).isNotNull() & strict_datetime_text(n).isNull()).alias(n)
                      for n in counted])
    parts = []
    for n in names:
        e, a = expected.get(n), actual.get(n)
        status = "missing" if a is None else "extra" if e is None else "ok" if e == a else "mistyped"
        failed = F.col(n).cast("bigint") if n in counted else F.lit(0).cast("bigint")
        passed = F.lit(True) if status == "ok" else (failed == 0) if status == "mistyped" else F.lit(False)
        parts.append(counts.select(F.lit(n).alias("column_name"), F.lit(e).cast("string").alias("expected_type"),
                                   F.lit(a).cast("string").alias("actual_type"), F.lit(status).alias("status"),
                                   failed.alias("failed_rows"), passed.alias("passed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gate_passed(results: DataFrame) -> bool:
    """True when every recorded check passed (reads the small results table only)."""
    return results.where(~F.col("passed")).limit(1).count() == 0
