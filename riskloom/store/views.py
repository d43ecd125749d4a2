"""Feature views: the entity keys, typed fields and TTL of a stored feature table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.clock import convert_to_utc, shift_clamped
from riskloom.functions.sqltext import quote
from riskloom.operators.clean import drop_incomplete, filter_period, nan_to_null
from riskloom.operators.columns import cast_columns, require_columns, with_expressions
from riskloom.sources import files

# Standard timestamp columns: when a row's values took effect, and when the row was loaded.
EVENT_TIME = "event_timestamp"
CREATED_TIME = "created"

# Sentinel TTL that exceeds the entire datetime range.
NO_EXPIRY = timedelta(days=3_660_000)

# Supported field types, mapped to their Spark SQL types.
FIELD_TYPES = {
    "Int32": "int",
    "Int64": "bigint",
    "Float32": "float",
    "Float64": "double",
    "String": "string",
}


@dataclass(frozen=True)
class Source:
    """A view's data source and the names of its key and timestamp columns.

    ``location`` is a Parquet path if it contains a slash, otherwise a catalog table. ``where`` is a
    SQL predicate that selects the view's rows. If ``keys`` is empty, the view's key names are used.
    """

    location: str | None = None
    event_time: str = EVENT_TIME
    created_time: str | None = CREATED_TIME
    keys: tuple[str, ...] = ()
    where: str = "true"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table at ``location``."""
        if self.location is None:
            raise ValueError("the view does not say where its source is")
        read_fn = spark.read.parquet if "/" in self.location else spark.table
        return read_fn(self.location)


@dataclass(frozen=True)
class FeatureView:
    """Timestamped features for the entity identified by ``keys``. Each row is valid for ``ttl``.

    Rows are ranked by event time, then created time, then ``fields`` in declared order, all
    descending. ``ties_are_copies`` declares that rows with the same keys and timestamps are exact
    duplicates, which lets retrieval read only the requested fields. If the source is partitioned
    by event date, set ``date_column`` to the partition column to enable partition pruning.

    Input tables must use the view's key names, ``EVENT_TIME`` and ``CREATED_TIME``. Use ``bind``
    to map the column names declared in ``source`` to these.
    """

    name: str
    keys: tuple[str, ...]
    fields: Mapping[str, str]
    ttl: timedelta
    ties_are_copies: bool = False
    date_column: str | None = None
    source: Source = Source()

    def __post_init__(self) -> None:
        unsupported = {
            name: dtype
            for name, dtype in self.fields.items()
            if dtype not in FIELD_TYPES
        }
        if unsupported:
            raise ValueError(
                f"view {self.name} has fields of unsupported types: {unsupported}"
            )

    @classmethod
    def from_table(
        cls,
        name: str,
        table: DataFrame,
        keys: Sequence[str],
        ttl: timedelta,
        date_column: str | None = None,
    ) -> FeatureView:
        """Infer a view's fields from a table's schema, excluding key, timestamp and date columns."""
        require_columns(table, [*keys, EVENT_TIME, CREATED_TIME], name)
        spark_to_field_type = {
            spark_type: dtype for dtype, spark_type in FIELD_TYPES.items()
        }
        fields = {
            column: spark_to_field_type.get(spark_type, spark_type)
            for column, spark_type in table.dtypes
            if column not in (*keys, EVENT_TIME, CREATED_TIME, date_column)
        }
        return cls(name, tuple(keys), fields, ttl, date_column=date_column)

    @classmethod
    def from_dict(cls, config: Mapping) -> FeatureView:
        """Deserialize a view from ``to_dict`` output. Entries with defaults may be omitted."""
        source_config = config.get("source", {})
        parsed = {
            "keys": tuple(config["keys"]),
            "ttl": (
                NO_EXPIRY if config["ttl"] is None else timedelta(seconds=config["ttl"])
            ),
            "source": Source(
                **{**source_config, "keys": tuple(source_config.get("keys", ()))}
            ),
        }
        kwargs = {
            field.name: config[field.name]
            for field in fields(cls)
            if field.name in config
        }
        return cls(**kwargs | parsed)

    def to_dict(self) -> dict:
        """Serialize the view to a dict, with the TTL in seconds or None for no expiry."""
        return asdict(self) | {
            "ttl": None if self.ttl == NO_EXPIRY else self.ttl.total_seconds()
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureView:
        """Load a view from a JSON file."""
        return cls.from_dict(files.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the view to a JSON file."""
        files.write_json(spark, path, self.to_dict())

    @property
    def ranking(self) -> list[str]:
        """The sort columns, in priority order, that determine which row is served for an entity."""
        return [EVENT_TIME, CREATED_TIME, *self.fields]

    @property
    def identity(self) -> list[str]:
        """The columns that make up the deduplication key."""
        return [
            *self.keys,
            *([EVENT_TIME, CREATED_TIME] if self.ties_are_copies else self.ranking),
        ]

    def bind(self, table: DataFrame) -> DataFrame:
        """Apply the source filter, map columns to standard names and convert timestamps to UTC.

        Raises an error listing all declared columns missing from the table.
        """
        key_mapping = dict(zip(self.keys, self.source.keys or self.keys, strict=True))
        time_mapping = {
            EVENT_TIME: self.source.event_time,
            CREATED_TIME: self.source.created_time,
        }
        required_cols = filter(
            None, [*key_mapping.values(), *time_mapping.values(), *self.fields]
        )
        require_columns(table, required_cols, f"the source of view {self.name}")
        exprs = {name: quote(column) for name, column in key_mapping.items()}
        for name, column in time_mapping.items():
            exprs[name] = (
                f"CAST({quote(column) if column else 'NULL'} AS TIMESTAMP_NTZ)"
            )
        return with_expressions(
            convert_to_utc(table, *time_mapping.values()).filter(self.source.where),
            exprs,
        )

    def project(self, source: DataFrame) -> DataFrame:
        """Select the view's columns from ``source``. Raises an error listing any missing columns."""
        columns = [*self.keys, *self.ranking]
        require_columns(source, columns, f"the source of view {self.name}")
        return convert_to_utc(source, EVENT_TIME, CREATED_TIME).selectExpr(
            *map(quote, columns)
        )

    def servable(self, source: DataFrame) -> DataFrame:
        """Select the view's columns and drop rows with a null key or event time."""
        return drop_incomplete(self.project(source), [*self.keys, EVENT_TIME])

    def alive(
        self, source: DataFrame, start_time: datetime, end_time: datetime
    ) -> DataFrame:
        """Return the servable rows whose TTL window overlaps the given time range."""
        ttl_cutoff = shift_clamped(start_time, -self.ttl)
        return self.servable(
            filter_period(source, EVENT_TIME, ttl_cutoff, end_time, self.date_column)
        )

    def conform(self, source: DataFrame) -> DataFrame:
        """Select the view's columns, cast fields to their declared types and convert NaN to null."""
        spark_types = {name: FIELD_TYPES[dtype] for name, dtype in self.fields.items()}
        return nan_to_null(cast_columns(nan_to_null(self.project(source)), spark_types))


@dataclass(frozen=True)
class FeatureService:
    """The features consumed by one model and the views that provide them.

    ``features`` lists view names or ``view:field`` references. If empty, all views are included.
    """

    views: tuple[FeatureView, ...]
    features: tuple[str, ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureService:
        """Load a service from a JSON file."""
        config = files.read_json(spark, path)
        views = tuple(map(FeatureView.from_dict, config["views"]))
        return cls(views, tuple(config.get("features", ())))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the service to a JSON file."""
        views = [view.to_dict() for view in self.views]
        files.write_json(spark, path, {"views": views, "features": self.features})
