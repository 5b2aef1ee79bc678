"""Text hand-off formats: headed rating CSVs, escaped TSV exports, quoted CSV.

Tab-separated exports use the escaping of a database dump: a backslash, tab,
newline or carriage return inside a value is written as ``\\\\``, ``\\t``,
``\\n`` or ``\\r`` and NULL as ``\\N``. Every record is then one physical line,
so the files stay splittable on read (no multi-line CSV parsing), and a value
that is literally ``\\N`` still comes back as itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARK = "\\N"


def _fail_if(condition: Column, message: Column, value: Column) -> Column:
    return F.when(condition, F.raise_error(message)).otherwise(value)


# --- headed comma-separated rating files ---------------------------------------------------


def write_ratings_csv(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write three-column rating files; every part file starts with the header line."""
    df.select(*columns).write.mode("overwrite").csv(path, header=True)


def read_ratings_csv(
    spark: SparkSession,
    path: str,
    names: Sequence[str] = ("user_id", "repo_id", "log10_commits"),
    types: Sequence[str] = ("bigint", "bigint", "double"),
    sep: str = ",",
) -> DataFrame:
    """Read rating lines: drop every line starting with the first column's name.

    The first three fields become the typed columns; a line with fewer fields
    or a field that does not parse fails the read instead of becoming NULL.
    """
    lines = spark.read.text(path).filter(~F.col("value").startswith(names[0]))
    fields = F.split(F.col("value"), sep)
    out = []
    for i, (name, dtype) in enumerate(zip(names, types)):
        raw = F.get(fields, i)
        parsed = F.expr(f"try_cast(_raw_{i} AS {dtype})")
        out.append((name, raw, parsed))
    staged = lines.select(
        F.col("value"), *[raw.alias(f"_raw_{i}") for i, (_, raw, _) in enumerate(out)]
    )

    def bad(i: int) -> Column:
        return F.concat(F.lit(f"malformed rating line (field {i + 1}): "), F.col("value"))

    return staged.select(
        *[
            _fail_if(parsed.isNull(), bad(i), parsed).alias(name)
            for i, (name, _, parsed) in enumerate(out)
        ]
    )


# --- escaped tab-separated exports --------------------------------------------------------


def _escape(c: Column) -> Column:
    text = c.cast("string")
    text = F.regexp_replace(text, r"\\", r"\\\\")
    text = F.regexp_replace(text, "\t", r"\\t")
    text = F.regexp_replace(text, "\n", r"\\n")
    text = F.regexp_replace(text, "\r", r"\\r")
    return F.coalesce(text, F.lit(NULL_MARK))


def _unescape(c: Column) -> Column:
    # Split on escaped backslashes first, so "\\n" (a backslash, then n) is not
    # read as a newline; then undo the other escapes piece by piece.
    def piece(s: Column) -> Column:
        s = F.regexp_replace(s, r"\\t", "\t")
        s = F.regexp_replace(s, r"\\n", "\n")
        return F.regexp_replace(s, r"\\r", "\r")

    decoded = F.array_join(F.transform(F.split(c, r"\\\\"), piece), "\\")
    return F.when(c == F.lit(NULL_MARK), F.lit(None).cast("string")).otherwise(decoded)


def _tsv_value(field: T.StructField) -> Column:
    if isinstance(field.dataType, T.TimestampNTZType):
        # date_format would convert through the session's time zone.
        text = F.col(field.name).cast("string")
        return F.rpad(F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0")
    return F.col(field.name)


def write_tsv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Export columns as headed, escaped, tab-separated text with ``\\N`` for NULL."""
    cols = list(columns or df.columns)
    fields = {f.name: f for f in df.schema.fields}
    escaped = df.select(*[_escape(_tsv_value(fields[c])).alias(c) for c in cols])
    # Escaped values hold no tab or line break, so the writer never needs to
    # quote; the quote character is disabled and each part file gets the header.
    (
        escaped.write.mode("overwrite")
        .option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("escapeQuotes", False)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .csv(path)
    )


def read_tsv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read an escaped TSV export back with a declared schema."""
    lines = spark.read.text(path)
    header = "\t".join(schema.fieldNames())
    lines = lines.filter(F.col("value") != F.lit(header))
    fields = F.split(F.col("value"), "\t", -1)
    cols = []
    for i, f in enumerate(schema.fields):
        text = _unescape(F.get(fields, i))
        if isinstance(f.dataType, T.StringType):
            cols.append(text.alias(f.name))
        elif isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS")).alias(f.name))
        else:
            cols.append(text.cast(f.dataType).alias(f.name))
    return lines.select(*cols)


# --- quoted comma-separated text ----------------------------------------------------------


def _double_backslashes(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.regexp_replace(F.col(f.name), r"\\", r"\\\\").alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_quoted_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Comma-separated text with every field in double quotes.

    Quotes inside values are doubled. As in a database dump, NULL is written
    as ``\\N`` and a backslash inside text as two, so NULL, the empty string and
    a value that is literally ``\\N`` all stay apart.
    """
    (
        _double_backslashes(df)
        .write.mode("overwrite")
        .option("quoteAll", True)
        .option("escape", '"')
        .option("header", header)
        .option("nullValue", NULL_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read :func:`write_quoted_csv` output back with a declared schema.

    Values may hold newlines, so records are parsed across lines; a record that
    does not fit the schema fails the read.
    """
    raw = (
        spark.read.schema(schema)
        .option("header", header)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", NULL_MARK)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )
    return raw.select(
        *[
            F.regexp_replace(F.col(f.name), r"\\\\", r"\\").alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )
