"""Lossless delimited-text exports of the operational tables.

Files are pipe-delimited UTF-8, each with a header, and use `%N` for null. Percent signs, pipes,
quotes, line breaks and NUL characters in values are percent-encoded. Every record is therefore a
single line, so large files are splittable across tasks, unlike multiline quoted CSV.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    nullif,
    replace,
    size,
    split,
    when,
)

from haulbook.functions.columns import with_columns_no_pushdown
from haulbook.sources.schemas import TEXT, Columns
from haulbook.sources.snapshot import SchemaError

SEPARATOR = "|"
NULL_MARKER = "%N"

# Order matters: the percent sign must be encoded first and decoded last.
ESCAPES = {
    "%": "%25",
    SEPARATOR: "%7C",
    '"': "%22",
    "\n": "%0A",
    "\r": "%0D",
    "\0": "%00",
}


def write_delimited(df: DataFrame, path: str) -> None:
    """Export the DataFrame to a new directory. Fail if the directory already exists."""
    fields = (
        coalesce(_encode_field(name, dtype), lit(NULL_MARKER)).alias(name)
        for name, dtype in df.dtypes
    )
    df.select(*fields).write.csv(
        path,
        sep=SEPARATOR,
        header=True,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_delimited(
    spark: SparkSession, path: str, columns: Columns
) -> tuple[DataFrame, DataFrame]:
    """Read an export. Return the parsed rows and the malformed lines, the latter with a `reason` column."""
    header = SEPARATOR.join(columns)
    lines_df = spark.read.text(path).toDF("line")
    first_line = lines_df.first()
    if first_line is not None and first_line.line != header:
        raise SchemaError(f"the export in {path} should start with the header {header}")

    records_df = lines_df.where(col("line") != header)
    split_df = with_columns_no_pushdown(
        records_df, fields=split("line", re.escape(SEPARATOR))
    )
    reason = when(size("fields") != len(columns), "wrong_field_count")
    values = []
    for index, (name, dtype) in enumerate(columns.items()):
        text = nullif(get("fields", index), lit(NULL_MARKER))
        values.append(_decode_field(text, dtype).alias(name))
        if dtype != TEXT:
            reason = reason.when(
                text.isNotNull() & _decode_field(text, dtype).isNull(), f"bad_{name}"
            )
    return (
        split_df.where(reason.isNull()).select(*values),
        split_df.select("line", reason.alias("reason")).dropna(),
    )


def _encode_field(name: str, dtype: str) -> Column:
    value = col(name)
    if dtype != TEXT:
        return value.cast(TEXT)
    for character, escape_sequence in ESCAPES.items():
        value = replace(value, lit(character), lit(escape_sequence))
    return value


def _decode_field(text: Column, dtype: str) -> Column:
    if dtype != TEXT:
        return text.try_cast(dtype)
    for character, escape_sequence in reversed(ESCAPES.items()):
        text = replace(text, lit(escape_sequence), lit(character))
    return text
