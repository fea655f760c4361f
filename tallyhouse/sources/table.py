"""Table definitions: schemas, plus the keys and constraints that the file format cannot enforce."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import DataType, NumericType

from tallyhouse.functions.rules import ValidationRule, max_length, not_null, one_of


@dataclass(frozen=True)
class Field:
    """A column definition. ``type`` is a Spark SQL type; ``parent`` names the table that a foreign key references."""

    name: str
    type: str
    nullable: bool = True
    width: int | None = None
    values: Sequence[Any] | None = None
    default: Any = None
    parent: str | None = None

    @property
    def rules(self) -> list[ValidationRule]:
        rules = [] if self.nullable else [not_null(self.name)]
        if self.width is not None:
            rules.append(max_length(self.name, self.width))
        if self.values is not None:
            rules.append(one_of(self.name, self.values))
        return rules


def required(name: str, sql_type: str, **options: Any) -> Field:
    """Define a non-nullable column."""
    return Field(name, sql_type, nullable=False, **options)


def optional(name: str, sql_type: str, **options: Any) -> Field:
    """Define a nullable column."""
    return Field(name, sql_type, nullable=True, **options)


@dataclass(frozen=True)
class StorageLayout:
    """A table's physical layout. It affects how much data is read and rewritten, but never query results.

    ``month_of`` names a date or timestamp column to partition by month. ``blocks`` sets the number of key-based
    partitions (blocks), which increases as they outgrow ``block_rows``; the first key column must be an integer.
    With ``buckets``, the table is bucketed and sorted by ``bucket_by``. ``key_filter`` enables Parquet Bloom filters
    on an integer key.
    """

    month_of: str | None = None
    blocks: int = 0
    block_rows: int = 1 << 20
    bucket_by: str | None = None
    buckets: int = 0
    key_filter: bool = True


class Table:
    """A named table schema. The primary key defaults to the first field unless ``key`` is given."""

    def __init__(
        self,
        name: str,
        *fields: Field,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        filing: StorageLayout = StorageLayout(),
    ) -> None:
        self.name = name
        self.fields = fields
        self.key = list(key) or [fields[0].name]
        self.partition_by = list(partition_by)
        self.filing = filing

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def rules(self) -> list[ValidationRule]:
        return [rule for field in self.fields for rule in field.rules]

    @property
    def enforced_rules(self) -> list[ValidationRule]:
        """The not-null and max-length rules. An unlisted value may be new rather than invalid, so it is only audited."""
        return [rule for rule in self.rules if rule.name != "values"]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def extended(self, *fields: Field, name: str | None = None) -> Table:
        """Return a copy with additional columns and, optionally, a new name."""
        return self._like(name or self.name, (*self.fields, *fields), self.filing)

    def widened(self, sql_type: str, *columns: str) -> Table:
        """Return a copy with the given columns widened to ``sql_type``."""
        fields = [
            replace(field, type=sql_type) if field.name in columns else field
            for field in self.fields
        ]
        return self._like(self.name, fields, self.filing)

    def filed(self, **overrides: Any) -> Table:
        """Return a copy with the given ``StorageLayout`` settings overridden."""
        return self._like(self.name, self.fields, replace(self.filing, **overrides))

    def to_json(self) -> str:
        fields = [asdict(field) for field in self.fields]
        definition = {
            "name": self.name,
            "fields": fields,
            "key": self.key,
            "partition_by": self.partition_by,
        }
        return json.dumps(
            definition | {"filing": asdict(self.filing)},
            ensure_ascii=False,
            default=list,
        )

    @staticmethod
    def from_json(json_str: str) -> Table:
        definition = json.loads(json_str)
        definition["filing"] = StorageLayout(**definition.get("filing", {}))
        return Table(
            definition.pop("name"),
            *(Field(**field) for field in definition.pop("fields")),
            **definition,
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.range(0).selectExpr(
            *(f"CAST(NULL AS {f.type}) AS `{f.name}`" for f in self.fields)
        )

    def project(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(f"CAST(`{f.name}` AS {f.type}) AS `{f.name}`" for f in self.fields)
        )

    def coerce(self, batch: DataFrame) -> DataFrame:
        """Coerce an incoming batch to the table's schema, matching columns by name.

        A missing column is filled with its default, or with null if it is nullable. Unknown columns, missing
        required columns without a default and values that do not fit their declared type raise an error.
        """
        source_types = {field.name: field.dataType for field in batch.schema}
        unknown_columns = source_types.keys() - self.columns
        if unknown_columns:
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(unknown_columns))}"
            )
        return batch.select(
            *(
                self._coerced(f, source_types.get(f.name)).alias(f.name)
                for f in self.fields
            )
        )

    def _like(self, name: str, fields: Sequence[Field], filing: StorageLayout) -> Table:
        return Table(
            name, *fields, key=self.key, partition_by=self.partition_by, filing=filing
        )

    def _coerced(self, field: Field, source_type: DataType | None) -> Column:
        if source_type is None:
            if field.default is None and not field.nullable:
                raise ValueError(
                    f"{self.name}.{field.name} is required and has no default"
                )
            return lit(field.default).cast(field.type)
        value = col(field.name)
        if source_type.simpleString() == field.type:
            return value
        cast_value = value.try_cast(field.type)
        is_valid = cast_value.isNotNull()
        if isinstance(source_type, NumericType):
            is_valid = cast_value.try_cast(source_type) == value
        error_message = concat(
            lit(f"{self.name}.{field.name} cannot hold "), value.cast("string")
        )
        return when(value.isNull() | is_valid, cast_value).otherwise(
            raise_error(error_message)
        )
