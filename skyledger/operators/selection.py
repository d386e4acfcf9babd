"""Filters and joins that apply a viewer's city selection. An empty selection means all cities."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_columns, make_struct
from skyledger.functions.times import timestamp_lit
from skyledger.operators.skew import spread_join
from skyledger.rules import DEFAULT_RANGE_HOURS

_CITY_SHARDS = 1024
_TOTALS_SALT_BUCKETS = 16
_NO_SHARD = -1


def for_cities(rows: DataFrame, cities: Sequence[str] | None) -> DataFrame:
    """Filter to one viewer's cities, using a predicate that can be pushed down to the scan."""
    return rows.filter(F.col("city").isin(list(cities))) if cities else rows


def create_single_view(
    spark: SparkSession,
    opened_at: datetime,
    cities: Sequence[str] | None = None,
    range_hours: int = DEFAULT_RANGE_HOURS,
    use_fahrenheit: bool = False,
) -> DataFrame:
    """Create a single-row views DataFrame from one viewer's settings."""
    return spark.range(1, numPartitions=1).select(
        *alias_columns(
            view_id="id",
            opened_at=timestamp_lit(opened_at),
            cities=F.lit(list(cities or ())).cast("array<string>"),
            range_hours=F.lit(range_hours),
            use_fahrenheit=F.lit(use_fahrenheit),
        )
    )


def _name_join_key(city: Column) -> Column:
    return make_struct(_name=city, _shard=F.lit(_NO_SHARD))


def _shard_join_key(shard: Column) -> Column:
    return make_struct(_name=F.lit(""), _shard=shard)


def _all_shard_keys(num_shards: int) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(num_shards - 1)), _shard_join_key)


def _join_by_name_or_shard(
    views: DataFrame, fallback_keys: Column, rows: DataFrame, row_keys: Column
) -> DataFrame:
    """Join each view to `rows` on its city names, or on `fallback_keys` if it lists no cities."""
    name_keys = F.transform(F.array_distinct("cities"), _name_join_key)
    view_keys = F.when(F.array_size("cities") > 0, name_keys).otherwise(fallback_keys)
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast the views.
    return (
        views.select("*", F.inline(view_keys))
        .drop("cities")
        .hint("merge")
        .join(rows.select("*", F.inline(row_keys)), ["_name", "_shard"])
        .drop("_name", "_shard")
    )


def join_cities(views: DataFrame, per_city: DataFrame) -> DataFrame:
    """Join each view to its selected cities in a table with a few rows per city.

    Each city has two join keys: its name, and the shard that its name hashes to. A view joins on
    its city names or, if it lists none, on all shards. This handles "all cities" in the same
    equi-join, distributed over one key per shard.
    """
    row_keys = F.array(
        _name_join_key(F.col("city")),
        _shard_join_key(F.pmod(F.hash("city"), F.lit(_CITY_SHARDS))),
    )
    return _join_by_name_or_shard(
        views, _all_shard_keys(_CITY_SHARDS), per_city, row_keys
    )


def with_all_cities_group(per_city: DataFrame) -> DataFrame:
    """Duplicate each row with a null `city`, so that grouping by city also yields a grand total."""
    return per_city.withColumn("city", F.explode(F.array("city", F.lit(None))))


def join_totals(views: DataFrame, totals: DataFrame) -> DataFrame:
    """Like `join_cities`, but an all-cities view matches only the grand total rows (null `city`).

    Those rows are replicated across salt buckets, so that such views do not all land in one partition.
    """
    salted_keys = F.array(
        _shard_join_key(F.pmod(F.hash("view_id"), F.lit(_TOTALS_SALT_BUCKETS)))
    )
    city = F.col("city")
    row_keys = F.when(city.isNull(), _all_shard_keys(_TOTALS_SALT_BUCKETS)).otherwise(
        F.array(_name_join_key(city))
    )
    return _join_by_name_or_shard(views, salted_keys, totals, row_keys)


def join_log(
    views: DataFrame,
    log: DataFrame,
    last_band: Column | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join each view to its selected cities in a log with an `id` column and many rows per city.

    If `last_band` is given, the log must have a `band` column, and a view matches only rows up to and
    including that band. The join is salted because the city with the most rows also tends to be the
    one that most viewers select.

    Pass `key_counts` to avoid counting the log. It holds the `count` per city (and per band, if bands
    are used) of the log or of a superset of it.
    """
    keys = ["city"] if last_band is None else ["city", "band"]
    log = log.filter(F.col("city").isNotNull())
    key_counts = log.groupBy(*keys).count() if key_counts is None else key_counts
    # List the keys from the same counts that identify hot keys, so that Spark needs only one scan for both.
    view_keys = join_cities(views, key_counts.filter(F.col("count") > 0).select(*keys))
    if last_band is not None:
        view_keys = view_keys.filter(F.col("band") <= last_band)
    return spread_join(log, view_keys, keys, "id", sizes=key_counts)
