"""Mixing a corpus to target shares of tokens along several dimensions, such as source and language.

Iterative proportional fitting (raking) finds a sampling probability for each cell, that is, each
combination of values. It works on the table of cells, so a huge source is just a few rows, and it
uses built-in functions only.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column
from skyledger.llm import corpus
from skyledger.operators.skew import broadcast_if_small
from skyledger.sources.scratch import materialize_parquet

BUDGET = 0.5
# Without stated shares, a value's target follows its size to this power, which favours small ones.
SMOOTHING = 0.7
TOPICS = 8
TOLERANCE = 1e-3
MAX_SWEEPS = 40
# Up to this many cells are raked in one task, without shuffles; more are raked by joins.
CELLS_PER_TASK = 100_000
_SWEEPS_PER_CHECK = 4
_CONTENT_WORD = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]{6,}+"

_log = logging.getLogger(__name__)

Shares = Mapping[str, Mapping[object, float]]


def token_count(text: ColumnOrName) -> Column:
    """The number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S++")), F.lit(0)).cast("long")


def vocabulary_topic(text: ColumnOrName, topics: int = TOPICS) -> Column:
    """A stand-in for a topic label: the bucket of the text's min-hashed word of six letters or more.

    The more such words two texts share, the likelier they get the same bucket. Null without any.
    """
    words = F.regexp_extract_all(text, F.lit(_CONTENT_WORD), 0)
    return F.pmod(
        F.array_min(F.transform(words, lambda word: F.xxhash64(word))), topics
    ).cast("int")


def mixture(
    docs: DataFrame,
    dimensions: Mapping[str, ColumnOrName] | None = None,
    shares: Shares | None = None,
    budget: float = BUDGET,
    tokens: ColumnOrName | None = None,
    seed: str = "mixture",
) -> DataFrame:
    """Each document's `dimensions`, `n_tokens`, sampling `probability` and whether to `keep` it.

    In expectation the kept documents hold the share `budget` of all tokens, divided along each
    dimension as `shares` says. The dimensions default to source, lang and `vocabulary_topic`. Stated
    shares are scaled to add up to 1, and values they leave out get none; a dimension without any
    follows `SMOOTHING`. No document is drawn twice, so a value with too few tokens is kept whole.

    Null is a value like any other. A text without tokens counts for nothing and is not kept. Rows
    without an id are left out, rows that share one are one document, and an empty table stays empty.
    """
    dimensions = dimensions or {
        "source": "source",
        "lang": "lang",
        "topic": vocabulary_topic("text"),
    }
    if not 0 < budget <= 1 or not set(shares or ()) <= set(dimensions):
        raise ValueError(
            "The budget must be above 0 and at most 1, and shares must be of the dimensions"
        )
    size = (
        token_count("text")
        if tokens is None
        else F.greatest(as_column(tokens).cast("long"), F.lit(0))
    )
    values = [as_column(value).alias(name) for name, value in dimensions.items()]
    described = corpus.deduplicate_by_id(docs).select(
        "doc_id", *values, size.alias("n_tokens")
    )
    described = materialize_parquet(described, "described")

    cells = (
        described.filter("n_tokens > 0")
        .groupBy(*dimensions)
        .agg(F.sum("n_tokens").alias("_tokens"))
    )
    cells = _rake(
        materialize_parquet(cells, "cells"), list(dimensions), shares or {}, budget
    )
    probability = F.when(
        F.col("n_tokens") > 0, F.least("_weight", F.lit(1.0))
    ).otherwise(0.0)
    drawn = _look_up(described, broadcast_if_small(cells), list(dimensions))
    drawn = drawn.select(*described.columns, probability.alias("probability"))
    return drawn.withColumn(
        "keep", corpus.uniform("doc_id", seed) < F.col("probability")
    )


def sample_mixture(docs: DataFrame, **settings) -> DataFrame:
    """The documents that `mixture` keeps with these settings, with all their columns."""
    docs = corpus.deduplicate_by_id(docs)
    return corpus.only(docs, mixture(docs, **settings).filter("keep"))


def _rake(
    cells: DataFrame, names: list[str], shares: Shares, budget: float
) -> DataFrame:
    """Give each cell a `_weight`, a product of one factor per dimension. Cut at 1, it is the probability.

    Each step scales the weights so that one dimension meets its targets. Sweeps over all dimensions
    go on until no probability moves by more than `TOLERANCE` of itself.
    """
    count, tokens = cells.agg(F.count("*"), F.sum("_tokens")).first()
    few = count <= CELLS_PER_TASK

    def with_total(rows: DataFrame, keys: list[str], value: Column) -> DataFrame:
        """Add the `_total` of the rows with the same keys: in place for few cells, else by shuffle."""
        if few:
            return rows.withColumn(
                "_total", F.sum(value).over(Window.partitionBy(*keys))
            )
        if not keys:
            return rows.withColumn("_total", F.lit(rows.agg(F.sum(value)).first()[0]))
        totals = rows.groupBy(*keys).agg(F.sum(value).alias("_total"))
        return _look_up(rows, materialize_parquet(totals, "totals"), keys)

    def gathered(rows: DataFrame) -> DataFrame:
        return rows.coalesce(1) if few else rows

    cells = gathered(cells).withColumn("_weight", F.lit(float(budget)))
    for name in names:
        share = _target_share(name, shares.get(name))
        cells = with_total(cells, [name], F.col("_tokens")).withColumnRenamed(
            "_total", "_size"
        )
        cells = with_total(cells, [], share * F.col("_tokens") / F.col("_size"))
        target = (
            F.coalesce(F.try_divide(share, "_total"), F.lit(0.0))
            * budget
            * (tokens or 0)
        )
        cells = cells.withColumn(f"_target_{name}", F.least(target, "_size")).drop(
            "_size", "_total"
        )

    probability = F.least("_weight", F.lit(1.0))
    for sweep in range(1, MAX_SWEEPS + 1):
        cells = gathered(cells).withColumn("_before", probability)
        for name in names:
            factor = F.coalesce(F.try_divide(f"_target_{name}", "_total"), F.lit(0.0))
            cells = with_total(cells, [name], F.col("_tokens") * probability)
            cells = cells.withColumn("_weight", F.col("_weight") * factor).drop(
                "_total"
            )
        if sweep % _SWEEPS_PER_CHECK == 0:
            cells = materialize_parquet(cells, "cells")
            if cells.filter(
                F.abs(probability - F.col("_before")) > TOLERANCE * F.col("_before")
            ).isEmpty():
                break
    else:
        _log.warning(
            "The target shares cannot all be met; those of %s were fitted last",
            names[-1],
        )
    return cells.select(*names, "_weight")


def _target_share(name: str, stated: Mapping[object, float] | None) -> Column:
    """The unscaled target share of a value of a dimension, given its `_size` in tokens."""
    if stated is None:
        return F.pow("_size", SMOOTHING)
    parts = (
        F.when(F.col(name).eqNullSafe(value), part) for value, part in stated.items()
    )
    return F.coalesce(*parts, F.lit(0.0))


def _look_up(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """A left join in which null keys match each other."""
    renamed = {key: f"_key_{number}" for number, key in enumerate(keys)}
    same = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(other)) for key, other in renamed.items()),
    )
    return rows.join(table.withColumnsRenamed(renamed), same, "left").drop(
        *renamed.values()
    )
