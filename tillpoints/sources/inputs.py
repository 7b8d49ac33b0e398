"""Named input datasets, independent of their storage location and format."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import rtrim
from pyspark.sql.types import StructField, StructType

from tillpoints.functions.codes import rtrim_strings
from tillpoints.functions.collation import (
    apply_collation,
    collate_column,
    pushdown_code_filter,
)
from tillpoints.programme import DEFAULT_PROGRAMME, Programme
from tillpoints.scope import Scope
from tillpoints.sources import files, schemas
from tillpoints.sources.intake import Intake
from tillpoints.sources.store_feed import StoreFeed
from tillpoints.sources.text_files import CsvFiles, JsonFiles

_NOT_FOUND_ERROR_CLASSES = {
    "PATH_NOT_FOUND",
    "TABLE_OR_VIEW_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
}


class MissingSourceError(LookupError):
    """Raised when an input is not configured or its location has no data."""


@dataclass(frozen=True)
class Source:
    """The storage location and format of a table.

    Attributes:
        location: A path, or a catalog name if the format is ``table``. Not required for formats
            configured entirely through options, such as ``jdbc``.
        format: ``table``, any format that Spark reads, ``intake`` for an `Intake` directory, or
            ``by_store`` for a `StoreFeed` directory.
        options: Reader and writer options, which override the library defaults.
        escaped: Whether the CSV uses the library's line break escaping, which makes files
            splittable. Standard CSV is read with one task per file.
    """

    location: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    escaped: bool = False

    def read(self, spark: SparkSession, schema: StructType, name: str) -> DataFrame:
        """Read with the declared schema, failing fast if the source or a column is missing."""
        with self._expecting(name):
            return schemas.conform_to_schema(
                self._load(spark, schema, name), schema, name
            )

    def records(self, spark: SparkSession, name: str) -> DataFrame:
        """Read an input's CSV or JSON records, including corrupt ones, for an `Intake`."""
        if self._text_files is None:
            raise ValueError(
                f"records are taken from csv or json, not from {self.format}"
            )
        with self._expecting(name):
            return self._text_files.records(spark, schemas.INPUTS[name], name)

    def create(self, df: DataFrame) -> None:
        """Write ``df`` to a new location so that it round-trips through `read`."""
        if self._text_files is not None:
            self._text_files.write(df)
        elif self.format == "table":
            df.write.options(**self.options).saveAsTable(self.location)
        else:
            df.write.options(**self.options).format(self.format).save(self.location)

    @property
    def _text_files(self) -> CsvFiles | JsonFiles | None:
        if self.format == "csv":
            return CsvFiles(self.location, self.options, self.escaped)
        return JsonFiles(self.location, self.options) if self.format == "json" else None

    @contextmanager
    def _expecting(self, name: str) -> Iterator[None]:
        try:
            yield
        except AnalysisException as error:
            if error.getCondition() in _NOT_FOUND_ERROR_CLASSES:
                raise MissingSourceError(f"{name} is not at {self.location}") from error
            raise

    def _load(self, spark: SparkSession, schema: StructType, name: str) -> DataFrame:
        if self._text_files is not None:
            return self._text_files.read(spark, schema, name)
        if self.format == "table":
            return spark.read.table(self.location)
        if self.format == "by_store":
            return StoreFeed(spark, self.location).read()
        if self.format == "intake":
            intake = Intake(spark, self.location, name)
            if not files.exists(spark, intake.path):
                raise MissingSourceError(
                    f"no {name} has been taken in at {self.location}"
                )
            return intake.accepted()
        return self._load_typed(spark, schema)

    def _load_typed(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.read.format(self.format).options(**self.options)
        df = reader.load(self.location)
        column_types = {column.name: column.dataType for column in df.schema}
        mismatched = [
            c for c in schema if column_types.get(c.name, c.dataType) != c.dataType
        ]
        if not mismatched or self.format not in ("parquet", "orc"):
            return df
        # Spark infers partition column types, so it reads chain_code=01 as the integer 1.
        (path,) = df.select("_metadata.file_path").first() or ("",)
        column_types |= {
            c.name: c.dataType for c in mismatched if f"/{c.name}=" in path
        }
        read_schema = StructType(
            [StructField(name, dtype) for name, dtype in column_types.items()]
        )
        return reader.schema(read_schema).load(self.location)


class Inputs:
    """Named job inputs. Each is loaded and validated once, on first access."""

    def __init__(
        self,
        spark: SparkSession,
        sources: Mapping[str, Source | DataFrame],
        filters: Mapping[str, Column] | None = None,
        programme: Programme = DEFAULT_PROGRAMME,
    ) -> None:
        self.spark = spark
        self._programme = programme
        self._places = dict(sources)
        self._filters = dict(filters or {})
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, base_path: str) -> Inputs:
        """Create inputs that are read from ``<base_path>/<name>.parquet``."""
        return cls(
            spark,
            {name: Source(f"{base_path}/{name}.parquet") for name in schemas.INPUTS},
        )

    def replacing(self, **overrides: Source | DataFrame) -> Inputs:
        """Return a copy with the given sources overridden."""
        merged = self._places | self._opened | overrides
        return Inputs(self.spark, merged, self._filters, self._programme)

    def under(self, programme: Programme) -> Inputs:
        """Return a copy in which `clean` applies the given programme's collation."""
        inputs_copy = copy(self)
        inputs_copy._programme = programme
        return inputs_copy

    def within(self, scope: Scope, any_chain: bool = False) -> Inputs:
        """Return a copy with both feeds and the ledger filtered to the scope's days and chains.

        With ``any_chain``, filter by day only, which also retains rows from unknown chains.
        """
        day_filter = scope.day_filter()
        codes = list(scope.chain_codes)
        code_col = collate_column(rtrim("chain_code"), self._programme)
        chain_filter = pushdown_code_filter(
            "chain_code", codes, self._programme
        ) & code_col.isin(codes)
        row_filter = day_filter if any_chain else day_filter & chain_filter
        filters = {
            "pos_lines": day_filter,
            "sales_lines": row_filter,
            "ledger_history": row_filter,
        }
        combined = {
            name: predicate & self._filters.get(name, True)
            for name, predicate in filters.items()
        }
        return Inputs(
            self.spark, self._places, self._filters | combined, self._programme
        )

    def place(self, name: str) -> Source | DataFrame:
        """Return the source or DataFrame configured for an input."""
        if name not in self._places or name not in schemas.INPUTS:
            raise MissingSourceError(f"no source is listed for {name}")
        return self._places[name]

    def raw(self, name: str) -> DataFrame:
        """Return an input with its declared schema, without cleaning its values."""
        if name not in self._opened:
            source = self.place(name)
            schema = schemas.INPUTS[name]
            if isinstance(source, Source):
                df = source.read(self.spark, schema, name)
            else:
                df = schemas.conform_to_schema(source, schema, name)
            self._opened[name] = (
                df.filter(self._filters[name]) if name in self._filters else df
            )
        return self._opened[name]

    def clean(self, name: str) -> DataFrame:
        """Return an input with its strings normalized by `cleaned`."""
        return self.cleaned(self.raw(name))

    def cleaned(self, df: DataFrame) -> DataFrame:
        """Trim trailing spaces from string columns and apply the programme's collation."""
        return apply_collation(rtrim_strings(df), self._programme)
