"""Spelling variants of city names. All tables match names exactly, so variants count as separate cities."""

from __future__ import annotations

import unicodedata
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_columns
from skyledger.operators.readings import is_usable, with_finite_numbers
from skyledger.schemas import STRING


def folded_name(city_col: str = "city") -> Column:
    """Normalize a name by trimming spaces, applying Unicode NFC and lowercasing.

    Spark has no built-in NFC, so non-ASCII names are normalized in Python, once per distinct name
    in each batch.
    """

    @F.arrow_udf(STRING)
    def normalize_names(names: pa.Array) -> pa.Array:
        encoded = names.dictionary_encode()
        normalized = [
            unicodedata.normalize("NFC", name).lower()
            for name in encoded.dictionary.to_pylist()
        ]
        return pa.array(normalized, pa.string()).take(encoded.indices)

    name = F.trim(city_col)
    is_ascii = F.octet_length(name) == F.length(name)
    return F.coalesce(
        normalize_names(F.when(~is_ascii, name)),
        F.translate(name, ascii_uppercase, ascii_lowercase),
    )


def location_conflicts(locations: DataFrame) -> DataFrame:
    """Return configured city names that have multiple coordinate pairs or multiple spellings."""
    named_locations = with_finite_numbers(locations.filter(F.col("city").isNotNull()))
    # Adding zero normalizes -0.0 to 0.0, so both count as the same coordinate.
    coordinate_key = F.concat(
        *[F.concat(F.col(name) + 0.0, F.lit(";")) for name in ("latitude", "longitude")]
    )
    facets = {
        "spelling": "city",
        "place": coordinate_key,
        "roster": F.col("roster_id").cast("string"),
    }
    value_counts = (
        named_locations.select(*alias_columns(folded_name=folded_name(), **facets))
        .unpivot("folded_name", list(facets), "facet", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("folded_name", "facet", "value")
        .count()
    )
    spelling_sort_key = F.when(
        F.col("facet") == "spelling", F.struct(-F.col("count"), "value")
    )
    return (
        value_counts.groupBy("folded_name")
        .agg(
            *[
                F.count_if(F.col("facet") == facet).alias(f"{facet}_count")
                for facet in facets
            ],
            F.min(spelling_sort_key)["value"].alias("usual_spelling"),
        )
        .filter((F.col("spelling_count") > 1) | (F.col("place_count") > 1))
    )


def unmatched_selections(views: DataFrame, readings: DataFrame) -> DataFrame:
    """Return names selected by viewers that match no known city, each with its most likely match."""
    selected_cities = views.select(
        F.explode(F.array_distinct("cities")).alias("city")
    ).dropna()
    known_cities = readings.filter(is_usable()).groupBy("city").count()
    most_common_spelling = F.min(F.struct(-F.col("count"), "city"))["city"].alias(
        "likely_city"
    )
    spellings = (
        known_cities.withColumn("folded", folded_name())
        .groupBy("folded")
        .agg(most_common_spelling)
    )
    return (
        selected_cities.groupBy("city")
        .agg(F.count("*").alias("view_count"))
        .join(known_cities, "city", "left_anti")
        .withColumn("folded", folded_name())
        .join(spellings, "folded", "left")
        .select(F.col("city").alias("selected_name"), "view_count", "likely_city")
    )
