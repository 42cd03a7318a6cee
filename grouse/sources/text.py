"""Sources for dense data kept as text.

* Matrix text holds one line per matrix **column**: ``col_id v0 v1 ... v63``.
* Response text holds one number per line; line ``k`` is observation ``k-1``.
* Indexed vector text holds ``index value`` lines in any order.

Each parser keeps good input, quarantines bad lines with a reason, and never
depends on line or file order. Everything is a DataFrame expression, so a scan
of many files splits across executors like any Parquet or text scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouse.functions.parse import (
    NUMBER_LINE_PATTERN,
    is_finite,
    parse_index,
    parse_number,
    split_fields,
    strip_blanks,
)
from grouse.functions.sizing import spread

# Observations per matrix line in the dense column layout (values after col_id).
DENSE_OBSERVATIONS = 64


@dataclass
class MatrixText:
    """Parsed matrix text.

    ``columns``: one row per kept column, ``(col_id, values array<double>)``.
    ``quarantine``: ``(line_id, col_id, reason)`` for every bad line, reason
    ``ragged``, ``token`` or ``conflict``.
    """

    columns: DataFrame
    quarantine: DataFrame

    @property
    def cells(self) -> DataFrame:
        """One row per kept column and observation: ``(col_id, i, value)``."""
        return self.columns.select(
            "col_id", F.posexplode("values").alias("i", "value")
        ).select("col_id", F.col("i").cast("bigint").alias("i"), "value")

    def report(self) -> DataFrame:
        """Counts of kept columns and of bad lines per reason, one row each."""
        kept = self.columns.agg(F.lit("kept_columns").alias("item"), F.count("*").alias("count"))
        bad = self.quarantine.groupBy(F.concat(F.lit("bad_lines:"), F.col("reason")).alias("item")).agg(
            F.count("*").alias("count")
        )
        return kept.unionByName(bad)

    def write(self, path: str) -> None:
        """Write the cell table, the quarantine and the counts under ``path``."""
        self.cells.write.mode("overwrite").parquet(f"{path}/cells")
        self.quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")
        self.report().write.mode("overwrite").parquet(f"{path}/report")


def parse_matrix_lines(lines: DataFrame, observations: int = DENSE_OBSERVATIONS) -> DataFrame:
    """Classify every matrix line; one row per non-empty line.

    Columns: ``line_id, col_id, values, reason`` where ``reason`` is null for a
    good line, else ``ragged`` (field count is not ``1 + observations``) or
    ``token`` (a field is not a finite number or the id is not an integer).
    The whole line is checked by one regular expression and the values are
    cast as one array, so parsing stays in generated code.
    """
    body = strip_blanks(F.regexp_replace(F.col("line"), r"\r\z", ""), carriage_returns=False)
    parsed = (
        lines.select("line_id", body.alias("body"))
        .where(F.col("body") != "")
        .select("line_id", "body", split_fields(F.col("body")).alias("fields"))
        .select(
            "line_id",
            F.size("fields").alias("nfields"),
            F.col("body").rlike(NUMBER_LINE_PATTERN).alias("tokens_ok"),
            "fields",
        )
    )
    shaped = F.col("tokens_ok") & (F.col("nfields") == observations + 1)
    values = F.when(shaped, F.slice("fields", 2, observations).cast("array<double>"))
    with_values = parsed.select(
        "line_id",
        "nfields",
        "tokens_ok",
        F.when(F.col("tokens_ok"), F.col("fields")[0].try_cast("bigint")).alias("col_id"),
        values.alias("values"),
    )
    finite = (F.array_max("values") < F.lit(float("inf"))) & (F.array_min("values") > F.lit(float("-inf")))
    reason = F.when(F.col("nfields") != observations + 1, F.lit("ragged")).when(
        ~F.col("tokens_ok") | F.col("col_id").isNull() | ~finite, F.lit("token")
    )
    return with_values.select(
        "line_id", "col_id", F.when(reason.isNull(), F.col("values")).alias("values"), reason.alias("reason")
    )


def ingest_matrix_text(lines: DataFrame, observations: int = DENSE_OBSERVATIONS) -> MatrixText:
    """Parse matrix text into validated columns and a quarantine.

    Good lines repeating a column with equal values count once; a column whose
    good lines disagree is quarantined entirely with reason ``conflict``.
    """
    parsed = parse_matrix_lines(spread(lines), observations).persist(StorageLevel.MEMORY_AND_DISK)
    good = parsed.where(F.col("reason").isNull())
    distinct_columns = good.select("col_id", "values").distinct()
    versions = distinct_columns.groupBy("col_id").agg(F.count("*").alias("versions"))
    conflicted = versions.where(F.col("versions") > 1).select("col_id")
    columns = distinct_columns.join(conflicted, "col_id", "left_anti")
    quarantine = parsed.where(F.col("reason").isNotNull()).select("line_id", "col_id", "reason").unionByName(
        good.join(conflicted, "col_id", "left_semi").select("line_id", "col_id", F.lit("conflict").alias("reason"))
    )
    return MatrixText(columns=columns, quarantine=quarantine)


def ingest_response_text(lines: DataFrame) -> DataFrame:
    """Parse response text into ``(i, value)``, with ``i = line_no - 1``.

    Empty lines are skipped. Any other line that is not a finite number fails
    the job with a clear error when the result is computed.
    """
    body = strip_blanks(F.col("line"))
    value = parse_number(F.col("body"))
    checked = F.when(value.isNull(), F.raise_error(F.concat(
        F.lit("response text: line "), F.col("line_no").cast("string"),
        F.lit(" is not a finite number: "), F.col("body"),
    ))).otherwise(value)
    return (
        lines.select("line_no", body.alias("body"))
        .where(F.col("body") != "")
        .select((F.col("line_no") - 1).cast("bigint").alias("i"), checked.cast("double").alias("value"))
    )


def check_response_length(response: DataFrame, observations: int) -> None:
    """Fail unless the response holds exactly observations ``0 .. observations-1``."""
    row = response.agg(
        F.count("*").alias("n"), F.countDistinct("i").alias("distinct"), F.min("i").alias("lo"), F.max("i").alias("hi")
    ).first()
    n, distinct, lo, hi = row["n"], row["distinct"], row["lo"], row["hi"]
    if n != observations or distinct != observations or lo != 0 or hi != observations - 1:
        raise ValueError(
            f"response length mismatch: {n} values (indexes {lo}..{hi}) for a matrix "
            f"with {observations} observations"
        )


@dataclass
class IndexedVector:
    """Parsed ``index value`` text: kept ``entries (index, value)`` and a quarantine."""

    entries: DataFrame
    quarantine: DataFrame

    def write(self, path: str) -> None:
        self.entries.write.mode("overwrite").parquet(f"{path}/entries")
        self.quarantine.write.mode("overwrite").parquet(f"{path}/quarantine")


def ingest_indexed_vector(lines: DataFrame) -> IndexedVector:
    """Parse index-value lines into a sparse vector.

    A good line has exactly two fields, an integer index >= 0 and a finite
    number. Others are ``ragged`` (field count) or ``token`` (unparsable).
    Exact repeats count once; an index with differing values is quarantined
    entirely as ``conflict``. Absent indexes are zero and are not output.
    """
    fields = split_fields(strip_blanks(F.col("line")))
    parsed = lines.select("line_id", fields.alias("f")).select(
        "line_id",
        F.size("f").alias("nfields"),
        parse_index(F.col("f")[0]).alias("index"),
        F.when(F.size("f") == 2, parse_number(F.col("f")[1])).alias("value"),
    )
    reason = F.when(F.col("nfields") != 2, F.lit("ragged")).when(
        F.col("index").isNull() | F.col("value").isNull(), F.lit("token")
    )
    parsed = parsed.select("line_id", "index", "value", reason.alias("reason"))
    good = parsed.where(F.col("reason").isNull())
    distinct_entries = good.select("index", "value").distinct()
    conflicted = (
        distinct_entries.groupBy("index").agg(F.count("*").alias("versions")).where(F.col("versions") > 1).select("index")
    )
    entries = distinct_entries.join(conflicted, "index", "left_anti")
    quarantine = parsed.where(F.col("reason").isNotNull()).select("line_id", "reason").unionByName(
        good.join(conflicted, "index", "left_semi").select("line_id", F.lit("conflict").alias("reason"))
    )
    return IndexedVector(entries=entries, quarantine=quarantine)


__all__ = [
    "DENSE_OBSERVATIONS",
    "IndexedVector",
    "MatrixText",
    "check_response_length",
    "ingest_indexed_vector",
    "ingest_matrix_text",
    "ingest_response_text",
    "is_finite",
    "parse_matrix_lines",
]
