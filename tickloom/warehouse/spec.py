"""Table specifications: schema, constraints and partitioning."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, raise_error, trunc, when

LOAD_NO = "load_no"


@dataclass(frozen=True)
class Period:
    """A date partition column ``name``, derived by truncating ``source`` to the day, week or month."""

    name: str
    source: str
    unit: str

    def value(self) -> Column:
        """Return the expression that computes a row's partition value."""
        source_date = col(self.source).cast("date")
        return source_date if self.unit == "day" else trunc(source_date, self.unit)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and partitioning.

    Attributes:
        name: Table name in the form ``layer.table``.
        columns: Mapping of column names to Spark types, in table order.
        key: Key columns, used for merges and checked by reports. Plain loads do not enforce uniqueness.
        required: Non-nullable columns.
        max_lengths: Maximum length in characters per string column, enforced on load.
        defaults: Default values for columns missing from a batch. Explicit nulls are preserved.
        period: Date partitioning, for tables that are updated a few dates at a time.
        by_load: Whether to partition by load number, which makes appends idempotent.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    period: Period | None = None
    by_load: bool = False

    @classmethod
    def like(cls, name: str, df: DataFrame) -> Self:
        """Create a spec with the schema of ``df`` and no constraints."""
        return cls(name, dict(df.dtypes))

    def named(self, name: str | None) -> Self:
        """Return a copy of this spec, renamed if ``name`` is given."""
        return replace(self, name=name or self.name)

    @property
    def layer(self) -> str:
        """The schema part of the table name."""
        return self.name.partition(".")[0]

    @property
    def short_name(self) -> str:
        """The table name without its layer prefix."""
        return self.name.partition(".")[2]

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return columns_to_ddl(self.columns)

    @property
    def partition_columns(self) -> dict[str, str]:
        """Mapping of partition column names to Spark types, outermost first."""
        date_columns = {self.period.name: "date"} if self.period else {}
        return {**date_columns, LOAD_NO: "bigint"} if self.by_load else date_columns

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast and reorder ``df`` to the table schema, matching columns by name and filling in defaults.

        Columns outside the schema are dropped. A type, length or not-null violation fails the Spark job that
        evaluates it, so a write containing invalid data commits nothing.
        """
        source_types = dict(df.dtypes)
        missing_cols = [
            name
            for name in self.required
            if name not in source_types and name not in self.defaults
        ]
        if missing_cols:
            raise ValueError(
                f"{self.name}: the batch lacks the required columns {missing_cols}"
            )
        return df.select(
            *[
                self._checked(name, source_types.get(name)).alias(name)
                for name in self.columns
            ]
        )

    def _checked(self, name: str, source_type: str | None) -> Column:
        target_type = self.columns[name]
        source = col(name) if source_type else lit(self.defaults.get(name))
        value = source if source_type == target_type else source.try_cast(target_type)
        violations = {}
        if name in self.required:
            violations["must not be null"] = source.isNull()
        if source_type not in (None, target_type):
            violations[f"does not fit {target_type}"] = (
                source.isNotNull() & value.isNull()
            )
        if name in self.max_lengths:
            violations[f"is over {self.max_lengths[name]} characters"] = (
                length(value) > self.max_lengths[name]
            )
        for message, is_invalid in violations.items():
            value = when(
                is_invalid, raise_error(f"{self.name}.{name} {message}")
            ).otherwise(value)
        return value


def columns_to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL string."""
    return ", ".join(
        f"{quote_name(name)} {data_type}" for name, data_type in columns.items()
    )


def quote_name(name: str) -> str:
    """Escape and quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
