"""CSV and JSON exports for users and downstream tools. Rewriting an export overwrites it."""

import uuid
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from hireloom.sources.filesystem import escape_glob, published_as

CRLF = "\r\n"
MALFORMED = "_malformed"
ExchangeFormat = Literal["csv", "json"]

# Multiline CSV files are not splittable, so keep each file small.
_RECORDS_PER_FILE = 500_000
_TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
_EXCHANGE_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        # Defaults to NUL, which would make NULs in quoted fields get consumed as escapes.
        "charToEscapeQuoteEscaping": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        **_TIME_FORMAT,
    },
    "json": {"ignoreNullFields": False, **_TIME_FORMAT},
}


def _csv_field(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"\r\n]'), quoted), text, F.lit(""))


def _csv_record(df: DataFrame) -> Column:
    """Format each row as spreadsheet-compatible CSV, rounding doubles to one decimal place.

    Report labels are free text, and with CRLF line endings Spark's CSV writer would rewrite their
    embedded line breaks.
    """
    fields = []
    for name, dtype in df.dtypes:
        value = df[name].cast("decimal(38,1)") if dtype == "double" else df[name]
        text = value.cast("string")
        fields.append(
            _csv_field(text) if dtype == "string" else F.coalesce(text, F.lit(""))
        )
    return F.concat_ws(",", *fields)


def write_report_csv(report: DataFrame, folder: str, name: str) -> None:
    """Publish a sorted report as the single file ``folder/name.csv``, always with a header.

    The file is staged next to the target path and moved into place once complete.
    """
    spark = report.sparkSession
    header = spark.range(-1, 0, numPartitions=1).select(
        "id", F.lit(",".join(report.columns))
    )
    records = report.select(F.monotonically_increasing_id(), _csv_record(report))
    lines = (
        header.union(records)
        .toDF("place", "line")
        .repartition(1)
        .sortWithinPartitions("place")
    )
    with published_as(spark, f"{folder}/{name}.csv") as staging_dir:
        lines.select("line").write.text(staging_dir, lineSep=CRLF)


def read_report_lines(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Read published report records as ``(report, line_no, line)``. Line 0 is the header."""
    files = spark.read.text(
        [escape_glob(f"{folder}/{name}.csv") for name in names], wholetext=True
    )
    records = F.regexp_extract_all("value", F.lit(r'((?:[^"\r]++|"[^"]*+")*+)\r\n'))
    return files.select(
        F.regexp_replace("_metadata.file_name", r"\.csv$", "").alias("report"),
        F.posexplode(records).alias("line_no", "line"),
    )


def write_listing_csv(df: DataFrame, folder: str, name: str) -> None:
    """Write a sorted DataFrame of any size to the directory ``folder/name.csv``.

    Each part file has a header. Reading the parts in file name order preserves the sort order.
    """
    writer = df.write.options(**_EXCHANGE_OPTIONS["csv"], lineSep=CRLF, emptyValue="")
    writer.mode("overwrite").csv(f"{folder}/{name}.csv")


def write_exchange(
    df: DataFrame, folder: str, name: str, file_format: ExchangeFormat
) -> None:
    """Write ``folder/name.csv`` or ``.json`` for a lossless round trip with ``read_exchange``."""
    writer = df.write.format(file_format).options(**_EXCHANGE_OPTIONS[file_format])
    writer = writer.option("maxRecordsPerFile", _RECORDS_PER_FILE).mode("overwrite")
    writer.save(f"{folder}/{name}.{file_format}")


def exchange_reader(
    spark: SparkSession, file_format: ExchangeFormat
) -> DataFrameReader:
    """Return a reader for ``write_exchange`` output. CSV uses a header and RFC 4180 quoting."""
    # With a null marker that matches no field, unquoted empty fields are null and quoted ones ''.
    options = {**_EXCHANGE_OPTIONS[file_format], "nullValue": uuid.uuid4().hex}
    return spark.read.format(file_format).options(**options)


def read_exchange(
    spark: SparkSession, folder: str, name: str, ddl: str, file_format: ExchangeFormat
) -> DataFrame:
    """Read an export with the given schema, keeping corrupt records as text in ``MALFORMED``."""
    reader = exchange_reader(spark, file_format).option(
        "columnNameOfCorruptRecord", MALFORMED
    )
    location = escape_glob(f"{folder}/{name}.{file_format}")
    return reader.schema(f"{ddl}, {MALFORMED} string").load(location)
