"""Reading raw CSV exports.

Exports arrive as headed CSV whose free-text fields may hold embedded
newlines and doubled quotes, and whose missing values are spelled in many
ways.  Every column is read as text, the missing-value spellings become NULL,
and the columns are then cast to the declared schema: a malformed value
raises (ANSI casts) instead of silently turning into NULL.

A multi-line CSV file cannot be split between tasks, so a large export
should be converted to Parquet once (:func:`csv_to_parquet`) and the jobs
pointed at the Parquet copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spellings read as missing: the default missing-value markers of the common
# dataframe CSV readers the exports were checked with.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def scan_csv(
    spark: SparkSession, path: str, declared: T.StructType | None = None, missing: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Read a headed CSV, treating the missing tokens as NULL.

    Columns get the types of ``declared``; without it, types are inferred
    from all values (:func:`inferred_types`).
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
    )
    if declared is not None:
        reader = reader.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in declared.fields]))
    raw = reader.csv(path)
    tokens = list(missing)
    text = raw.select(*[F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c) for c in raw.columns])
    declared = declared if declared is not None else inferred_types(text)
    return text.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in declared.fields])


def inferred_types(text: DataFrame) -> T.StructType:
    """For each text column the first of whole number, number and time that all its values are, else text.

    One pass over all rows; a column without values stays text.
    """
    kinds = [T.LongType(), T.DoubleType(), T.TimestampNTZType()]
    values = [F.col(f"`{c}`") for c in text.columns]
    found = text.agg(
        *[F.count(v) for v in values], *[F.count(v.try_cast(kind)) for kind in kinds for v in values]
    ).first()
    width = len(values)
    return T.StructType(
        [
            T.StructField(
                name,
                next((k for j, k in enumerate(kinds, 1) if found[i] and found[j * width + i] == found[i]), T.StringType()),
            )
            for i, name in enumerate(text.columns)
        ]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV that :func:`scan_csv` reads back (quotes doubled, microsecond times).

    The target folder must not exist yet; nothing is overwritten.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def csv_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str, declared: T.StructType) -> DataFrame:
    """Convert a CSV export to Parquet once, so later scans can be split and pruned.

    The Parquet folder must not exist yet; nothing is overwritten.
    """
    scan_csv(spark, csv_path, declared).write.mode("errorifexists").parquet(parquet_path)
    return spark.read.schema(declared).parquet(parquet_path)
