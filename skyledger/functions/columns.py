"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ColumnOrName = Column | str


def built_once[Built](build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder per SparkContext.

    Building a large expression takes hundreds of calls into the JVM.
    """
    cached_build = cache(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing existing Columns through."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for unpacking into `select` or `agg`."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct from the given fields. Structs sort by their fields, left to right."""
    return F.struct(*alias_columns(**fields))


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, without re-evaluating an expensive expression in later filters.

    Predicate pushdown inlines a projected expression into the filter once per reference. A filter on
    a generator's output cannot be pushed down, so the value is exploded from a single-element array.
    """
    return df.withColumn(name, F.explode_outer(F.array(expr)))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .limit(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def lookup(table: Mapping, key: ColumnOrName, default: str | None = None) -> Column:
    """Look up `key` in a small map literal without a join. Null and missing keys return `default`."""
    lookup_map = F.create_map(
        *[F.lit(item) for entry in table.items() for item in entry]
    )
    return F.coalesce(F.try_element_at(lookup_map, as_column(key)), F.lit(default))
