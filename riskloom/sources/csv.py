"""Lossless reading and writing of CSV files with headers.

By default, Spark trims whitespace, escapes with backslashes and reads empty strings as null. These
functions write standard CSV instead (RFC 4180; null is an empty field and an empty string is
``""``) and read every value back unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from riskloom.functions.names import normalize_name
from riskloom.functions.sqltext import literal, quote
from riskloom.operators.columns import normalize_columns, require_columns
from riskloom.sources.csv_records import (
    has_large_files,
    has_quoted_line_breaks,
    read_multiline_records,
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# An empty field is always null. A nullValue sentinel found in no file stops "" becoming null too.
_EMPTY_FIELD_SENTINEL = uuid.uuid4().hex


def _may_contain_newlines(field: StructField) -> bool:
    return isinstance(field.dataType, StringType) or not field.name.isprintable()


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with CSV files (with a header, no index) and return the written rows."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path, lineSep="\n")
    # Each file was written by a single task, so it can be read without splitting.
    multi_line = any(map(_may_contain_newlines, df.schema))
    return _reader(df.sparkSession, df.schema).csv(
        path, lineSep="\n", multiLine=multi_line
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_sep: str | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV, failing on a malformed record or a header that does not match ``schema``.

    Large files are split across tasks. For ``multi_line`` files (with line breaks inside quotes),
    this requires a shuffle and all quotes must be balanced. By default, ``multi_line`` is detected
    with an extra scan. If ``schema`` is omitted, types are inferred in another scan. If
    ``line_sep`` is omitted, it is auto-detected. ``inf`` and ``-inf`` are parsed as numbers.
    """
    if multi_line is None:
        may_be_multiline = schema is None or any(map(_may_contain_newlines, schema))
        multi_line = may_be_multiline and has_quoted_line_breaks(spark, path)
    if multi_line and has_large_files(spark, path):
        columns = _read_header(spark, path) if schema is None else schema.names
        return _parse_records(
            read_multiline_records(spark, path, line_sep), columns, schema
        )
    return _reader(spark, schema).csv(path, lineSep=line_sep, multiLine=multi_line)


def _reader(spark: SparkSession, schema: StructType | None) -> DataFrameReader:
    reader = (
        spark.read.option("inferSchema", True)
        if schema is None
        else spark.read.schema(schema)
    )
    return reader.options(
        **_CSV_OPTIONS,
        # Column pruning would let records with too few or too many fields go undetected.
        columnPruning=False,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=_EMPTY_FIELD_SENTINEL,
        positiveInf="inf",
        negativeInf="-inf",
    )


def _read_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**_CSV_OPTIONS).csv(path, multiLine=True).columns


def _parse_records(
    records: DataFrame, columns: list[str], schema: StructType | None
) -> DataFrame:
    spark = records.sparkSession
    expected_header = literal(
        ",".join(columns).replace(_EMPTY_FIELD_SENTINEL, "").replace('"', "")
    )
    header_matches = f"""lower(replace(value, '"')) = lower({expected_header})"""
    error_expr = (
        "raise_error(concat('CSV header does not conform to the schema in ', file))"
    )
    data_rows = records.filter(
        f"IF(is_header, IF({header_matches}, false, {error_expr}), true)"
    ).select("value")
    # The JVM CSV reader accepts a Dataset[String], but PySpark does not expose that overload.
    string_dataset = getattr(data_rows._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    reader = _reader(spark, schema).options(header=False, lineSep="\n")
    return DataFrame(reader._jreader.csv(string_dataset), spark).toDF(*columns)


def read_csv_columns(
    spark: SparkSession, path: str, declared: StructType, multi_line: bool | None = None
) -> DataFrame:
    """Read the declared columns, regardless of their order or case in the header.

    Extra columns, such as an unnamed index, are dropped, and a missing declared column raises an
    error. Integers may be formatted like ``12.0``, as DataFrame libraries do for columns with
    nulls; ``12.5`` fails the read.
    """
    # Spark names an unnamed index column _c0, but header validation expects the sentinel instead.
    header = [
        _EMPTY_FIELD_SENTINEL if name == "_c0" else name
        for name in _read_header(spark, path)
    ]
    non_integer_types = {
        f.name: f.dataType for f in declared if not isinstance(f.dataType, IntegralType)
    }
    fields = [
        StructField(name, non_integer_types.get(normalize_name(name), StringType()))
        for name in header
    ]
    if (
        multi_line is None
        and len(header) == len(declared)
        and StringType() not in non_integer_types.values()
    ):
        multi_line = False
    df = normalize_columns(
        read_csv(spark, path, StructType(fields), multi_line=multi_line)
    )
    require_columns(df, declared.names, path)
    return df.selectExpr(
        *(
            quote(f.name) if f.name in non_integer_types else _parse_integer_expr(f)
            for f in declared
        )
    )


def _parse_integer_expr(field: StructField) -> str:
    """Build SQL to cast a string column to an integer, avoiding floats so large IDs stay exact."""
    column = quote(field.name)
    sql_type = field.dataType.simpleString()
    digits_expr = rf"regexp_replace({column}, r'\.0*$', '')"
    error_message = (
        f"concat({literal(f'not a whole number in {field.name}: ')}, {column})"
    )
    cast_expr = (
        f"try_cast(IF(contains({column}, '.'), {digits_expr}, {column}) AS {sql_type})"
    )
    return f"IF({column} != '', coalesce({cast_expr}, raise_error({error_message})), NULL) AS {column}"
