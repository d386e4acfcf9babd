"""Allowing and blocking URLs: by rule where one fits, and else by boosted trees on how the URL looks.

Parsing, features, the histograms for training and the trees themselves are all built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, alias_columns
from skyledger.llm import boosting, corpus
from skyledger.operators.skew import broadcast_if_small
from skyledger.sources.scratch import materialize_parquet

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 25_000
NUM_TREES = 10
MAX_DEPTH = 3
# A suffix's share of blocked URLs is pulled towards the overall share, as by this many more URLs.
SUFFIX_PRIOR = 20
_NUM_FOLDS = 4

# The endings of hosts and paths on which statistics are kept.
_SUFFIXES = {
    "top_level": ("host", r"(?:^|\.)([^.]*+)\z"),
    "domain": ("host", r"(?:^|\.)([^.]*+\.[^.]*+)\z"),
    "extension": ("path", r"\.([^./]*+)\z"),
}


class Rule(NamedTuple):
    """A verdict for a lower-case host and all its subdomains, where the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def url_parts(url: ColumnOrName) -> dict[str, Column]:
    """The `host`, from the first `://` on and with A-Z lower-cased, and the `path`; else both empty."""
    url = F.coalesce(url, F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*+)([^?#]*+)", part) for part in (1, 2)
    )
    return {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}


def match_longest_rule(rules: Sequence[Rule]) -> Column:
    """A struct of the longest `rule` that fits `host` and `path`, and its `verdict`. In a tie, block wins."""
    host, path = F.col("host"), F.col("path")
    choices = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    )
    return F.coalesce(
        *choices, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def entropy(text: Column) -> Column:
    """The Shannon entropy of a text's characters, in bits."""
    runs = F.regexp_extract_all(
        F.array_join(F.sort_array(F.split(text, "")), ""), F.lit(r"(?s)(.)\1*+"), 0
    )
    spread = F.aggregate(
        runs,
        F.lit(0.0),
        lambda total, run: total + F.length(run) * F.log2(F.length(run)),
    )
    return F.coalesce(
        F.log2(F.length(text)) - F.try_divide(spread, F.length(text)), F.lit(0.0)
    )


def lexical_features() -> dict[str, Column]:
    """What can be read off the columns `url`, `host` and `path` alone. None is ever null."""
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*+\?([^#]*+)", 1)

    def count(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "first_label_length": F.length(F.substring_index(host, ".", 1)),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count(host, "[^.]++"),
        "path_depth": count(path, "[^/]++"),
        "host_hyphens": count(host, "-"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": count(query, "[^&]++"),
        "escapes": count(url, "%[0-9A-Fa-f]{2}"),
    }


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    labelled: DataFrame | None = None,
    max_examples: int = MAX_EXAMPLES,
    trees: int = NUM_TREES,
    depth: int = MAX_DEPTH,
) -> DataFrame:
    """For each row of `pages` (`page_id`, `url`): `host`, `path`, `rule`, `verdict` and `block_score`.

    The trees learn from at most `max_examples` distinct URLs: those in `labelled` (`url`, `verdict`)
    and the pages that a rule decides. Suffix statistics are counted over all URLs. Where no rule fits,
    a score above one half blocks; without any example every score is one half.

    A null URL, or one without `://`, has an empty host and path and is left to the trees. Every row
    gets an answer, also a repeated one or one without an id. An empty table stays empty.
    """
    urls = (
        pages.select("page_id", "url")
        .withColumns(url_parts("url"))
        .withColumn("fit", match_longest_rule(rules))
    )
    urls = urls.select(
        "page_id", "url", "host", "path", "fit.*", F.lit(True).alias("is_page")
    )
    if labelled is not None:
        known = labelled.select(
            "url", "verdict", F.lit(False).alias("is_page")
        ).withColumns(url_parts("url"))
        urls = urls.unionByName(known, allowMissingColumns=True)

    is_blocked = F.col("verdict") == BLOCK
    lexical = lexical_features()
    urls, statistics = _with_suffix_statistics(urls, is_blocked)
    examples = urls.filter("verdict is not null").select(
        "url", "host", "path", "verdict", *statistics
    )
    examples = corpus.sample(
        examples.distinct(), F.struct("url", "verdict"), max_examples
    )
    names = [*lexical, *statistics]
    fitted = boosting.fit_dataframe(
        examples.withColumns(lexical), names, is_blocked, trees, depth
    )
    score = boosting.probability(fitted, names)

    scored = (
        urls.filter("is_page").withColumns(lexical).withColumn("block_score", score)
    )
    verdict = F.coalesce(
        "verdict", F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    )
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score"
    )


def _with_suffix_statistics(
    urls: DataFrame, is_blocked: Column
) -> tuple[DataFrame, list[str]]:
    """Add how common each suffix of a URL is, and how often it is blocked; return those columns' names.

    URLs are hashed into folds, and each gets the share among the other folds. With its own verdict in
    there, the trees would learn to read that off for every rare suffix, and learn nothing else.
    """
    urls = urls.withColumns(
        {kind: F.regexp_extract(*source, 1) for kind, source in _SUFFIXES.items()}
    )
    urls = urls.withColumn("fold", F.pmod(F.hash("url"), F.lit(_NUM_FOLDS)))

    def outside_each_fold(condition: Column) -> Column:
        return F.array(
            *(
                F.count_if(condition & (F.col("fold") != fold))
                for fold in range(_NUM_FOLDS)
            )
        )

    counts = alias_columns(
        seen=F.count("*"),
        judged=outside_each_fold(is_blocked.isNotNull()),
        blocked=outside_each_fold(is_blocked),
    )
    suffixes = urls.unpivot(["verdict", "fold"], list(_SUFFIXES), "kind", "suffix")
    suffixes = materialize_parquet(
        suffixes.groupBy("kind", "suffix").agg(*counts), "suffixes"
    )
    overall = (
        suffixes.agg(F.expr("try_divide(sum(blocked[0]), sum(judged[0]))")).first()[0]
        or 0.0
    )
    share = (F.expr("blocked[fold]") + SUFFIX_PRIOR * overall) / (
        F.expr("judged[fold]") + SUFFIX_PRIOR
    )

    names = []
    for kind in _SUFFIXES:
        own = (
            suffixes.filter(F.col("kind") == kind)
            .drop("kind")
            .withColumnRenamed("suffix", kind)
        )
        added = {f"{kind}_count": F.col("seen"), f"{kind}_blocked": share}
        urls = (
            urls.join(broadcast_if_small(own), kind, "left")
            .withColumns(added)
            .drop(*own.columns)
        )
        names += added
    return urls, names
