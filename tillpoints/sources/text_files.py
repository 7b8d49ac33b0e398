"""CSV and JSON I/O with a declared schema. Reads fail fast or report per-record diagnostics."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    from_csv,
    from_json,
    is_valid_utf8,
    isnotnull,
    isnull,
    json_array_length,
    json_object_keys,
    lit,
    make_valid_utf8,
    replace,
    when,
)
from pyspark.sql.types import StructField, StructType

from tillpoints.sources import schemas
from tillpoints.sources.schemas import TEXT

# Parse failure reasons: the record's structure is invalid, or a value does not match its type.
MALFORMED, BAD_VALUE = "malformed", "bad_value"

# Columns that `records` appends to the schema. All except file are null for a valid record.
DIAGNOSTICS_SCHEMA = schemas.schema_of(
    file=TEXT, reason=TEXT, bad_columns=TEXT, record=TEXT
)

_CORRUPT_RECORD_FIELD = StructField("_corrupt", TEXT)
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD.name,
}
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# These options preserve whitespace and quotes, and keep null distinct from the empty string.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
_JSON_OPTIONS = {"ignoreNullFields": "false", "mode": "FAILFAST"}

# Line break encoding for escaped CSV. U+241B is the printable symbol for the escape character.
_CSV_ESCAPES = {"␛": "␛e", "\n": "␛n", "\r": "␛r"}


def _replace_in_strings(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    dtypes = df.drop(_CORRUPT_RECORD_FIELD.name).dtypes
    string_cols = {name: df[f"`{name}`"] for name, dtype in dtypes if dtype == "string"}
    for old, new in replacements:
        string_cols = {
            name: replace(col, lit(old), lit(new)) for name, col in string_cols.items()
        }
    return df.withColumns(string_cols)


def _build_string_schema(names: Iterable[str]) -> StructType:
    return StructType(
        [*(StructField(name, TEXT) for name in names), _CORRUPT_RECORD_FIELD]
    )


def _with_parse_diagnostics(
    df: DataFrame, schema: StructType, raw_fields: Column
) -> DataFrame:
    """Add the `DIAGNOSTICS_SCHEMA` columns.

    ``raw_fields`` holds a corrupt record's fields as strings, where available. Spark returns
    partial results for corrupt records, so a bad value is a non-null string that parsed to null.
    """
    is_corrupt = isnotnull(_CORRUPT_RECORD_FIELD.name)
    raw_values = F.col("_texts")
    has_fields = (
        raw_values.isNotNull() & raw_values[_CORRUPT_RECORD_FIELD.name].isNull()
    )
    bad_columns = (
        when(raw_values[name].isNotNull() & isnull(name), name) for name in schema.names
    )
    return df.withColumn("_texts", when(is_corrupt, raw_fields)).select(
        *(when(~is_corrupt, F.col(name)).alias(name) for name in schema.names),
        F.col("_file").alias("file"),
        when(has_fields, BAD_VALUE).when(is_corrupt, MALFORMED).alias("reason"),
        when(has_fields, concat_ws(",", *bad_columns)).alias("bad_columns"),
        F.col(_CORRUPT_RECORD_FIELD.name).alias("record"),
    )


@dataclass(frozen=True)
class CsvFiles:
    """CSV files with a common header. Quotes are escaped by doubling; columns are matched by name.

    Standard CSV may contain quoted line breaks, so each file is read by a single task. With
    ``escaped``, line breaks are written as escape sequences, which makes the files splittable.
    """

    location: str
    options: Mapping[str, str]
    escaped: bool = False

    def write(self, df: DataFrame) -> None:
        """Write ``df`` to a new location so that it round-trips through `read`."""
        df = _replace_in_strings(df, _CSV_ESCAPES.items() if self.escaped else ())
        df.write.options(**_TIMESTAMP_OPTIONS | _CSV_OPTIONS | dict(self.options)).csv(
            self.location
        )

    def read(self, spark: SparkSession, schema: StructType, name: str) -> DataFrame:
        """Read the files. A corrupt record fails the job that parses it."""
        reader = self._reader(spark)
        return self._rows(reader, self._columns(reader, schema, name))

    def records(self, spark: SparkSession, schema: StructType, name: str) -> DataFrame:
        """Read every record with its `DIAGNOSTICS_SCHEMA` columns and, if valid, its values."""
        reader = self._reader(spark).options(**_PERMISSIVE_OPTIONS)
        file_schema = self._columns(reader, schema, name)
        df = self._rows(reader, StructType([*file_schema, _CORRUPT_RECORD_FIELD]))
        string_ddl = _build_string_schema(file_schema.names).toDDL()
        raw_fields = from_csv(
            _CORRUPT_RECORD_FIELD.name,
            string_ddl,
            self._reading_options() | _PERMISSIVE_OPTIONS,
        )
        return _with_parse_diagnostics(
            df.withColumn("_file", F.col("_metadata.file_path")), schema, raw_fields
        )

    def _reading_options(self) -> dict[str, str]:
        # An unquoted empty field is null regardless of nullValue. A sentinel that matches no real
        # value prevents quoted empty strings from also being read as null.
        return {"nullValue": uuid.uuid4().hex} | _CSV_OPTIONS | dict(self.options)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        reader = spark.read
        if not self.escaped:
            # Set lineSep explicitly: auto-detection would also rewrite line endings inside quotes.
            header, *_ = spark.read.text(self.location, lineSep="\n").first() or ("",)
            reader.options(
                multiLine="true", lineSep="\r\n" if header.endswith("\r") else "\n"
            )
        return reader.options(**self._reading_options())

    def _columns(
        self, reader: DataFrameReader, schema: StructType, name: str
    ) -> StructType:
        header = reader.csv(self.location).columns
        schemas.require_columns(header, schema, name)
        fields_by_name = {column.name: column for column in schema}
        return StructType(
            [fields_by_name.get(column, StructField(column, TEXT)) for column in header]
        )

    def _rows(self, reader: DataFrameReader, schema: StructType) -> DataFrame:
        unescapes = [(escape, char) for char, escape in reversed(_CSV_ESCAPES.items())]
        return _replace_in_strings(
            reader.schema(schema).csv(self.location), unescapes if self.escaped else ()
        )


@dataclass(frozen=True)
class JsonFiles:
    """JSON Lines files with one object per line. Null fields may be omitted."""

    location: str
    options: Mapping[str, str]

    def write(self, df: DataFrame) -> None:
        """Write ``df`` to a new location so that it round-trips through `read`."""
        df.write.options(**_TIMESTAMP_OPTIONS | self._options).json(self.location)

    def read(self, spark: SparkSession, schema: StructType, name: str) -> DataFrame:
        """Read the files. A corrupt record fails the job that parses it."""
        self._require_columns(spark, schema, name)
        return spark.read.options(**self._options).schema(schema).json(self.location)

    def records(self, spark: SparkSession, schema: StructType, name: str) -> DataFrame:
        """Read each non-blank line with its `DIAGNOSTICS_SCHEMA` columns and, if valid, its values.

        Lines are read as text because Spark's JSON reader would expand an array into multiple
        records and silently drop anything after a line's first value.
        """
        self._require_columns(spark, schema, name)
        line = F.col("value")
        options = self._options | _PERMISSIVE_OPTIONS
        json_array = concat(lit("["), line, lit(",0]"))
        is_single_value = is_valid_utf8(line) & json_array_length(
            json_array
        ).eqNullSafe(2)
        lines_df = spark.read.text(self.location).filter(line.rlike(r"\S"))
        parsed_df = lines_df.select(
            from_json(
                line, StructType([*schema, _CORRUPT_RECORD_FIELD]), options
            ).alias("parsed"),
            is_single_value.alias("_is_whole"),
            F.col("_metadata.file_path").alias("_file"),
            line,
        )
        is_valid = (
            F.col("_is_whole") & F.col("parsed")[_CORRUPT_RECORD_FIELD.name].isNull()
        )
        df = parsed_df.withColumns(
            {column: F.col("parsed")[column] for column in schema.names}
            | {_CORRUPT_RECORD_FIELD.name: when(~is_valid, make_valid_utf8(line))}
        )
        raw_fields = when(
            F.col("_is_whole"),
            from_json(line, _build_string_schema(schema.names), options),
        )
        return _with_parse_diagnostics(df, schema, raw_fields)

    @property
    def _options(self) -> dict[str, str]:
        return _JSON_OPTIONS | dict(self.options)

    def _require_columns(
        self, spark: SparkSession, schema: StructType, name: str
    ) -> None:
        # JSON has no header. The first record usually has every column; if not, scan all records.
        keys_df = spark.read.text(self.location).select(
            json_object_keys("value").alias("keys")
        )
        first_row = keys_df.dropna().first()
        if first_row is not None and not set(schema.names) <= set(first_row[0]):
            reader = spark.read.options(**self._options | {"mode": "DROPMALFORMED"})
            schemas.require_columns(reader.json(self.location).columns, schema, name)
