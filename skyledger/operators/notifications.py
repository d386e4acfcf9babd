"""Alert throttling: repeats are suppressed during a cooldown, while escalations are always sent.

Whether an alert is sent depends on the last sent alert, which a window function cannot express. For
a typical city, alerts are collected into one row and folded in time order. For a skewed city, each
alert gets a pointer to the alert that would be sent next, and the chain from the first alert is
resolved by pointer doubling.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.alerts import level_name
from skyledger.functions.columns import alias_columns
from skyledger.functions.times import add_interval
from skyledger.operators.ordered import with_running_aggregates
from skyledger.operators.readings import filter_alerts, deduplicate_readings
from skyledger.operators.skew import broadcast_if_small
from skyledger.rules import NORMAL, SEVERE, WARNING
from skyledger.sources.scratch import checkpoint

COOLDOWN_PERIOD = timedelta(hours=3)
MAX_FOLDED_ALERTS = 500_000
_SENT_COLUMNS = ["city", "observed_at", "ingest_seq", "rank", "remaining"]


def throttle_alerts(
    readings: DataFrame,
    cooldown: timedelta = COOLDOWN_PERIOD,
    max_folded: int = MAX_FOLDED_ALERTS,
) -> DataFrame:
    """Return the alerts to send, each with its `reason` and the count suppressed after it (`held_back`)."""
    alerts = (
        deduplicate_readings(readings)
        .filter(F.col("rank") > NORMAL)
        .select(*_SENT_COLUMNS[:-1])
    )
    alert_counts = filter_alerts(readings).groupBy("city").count()
    skewed_cities = checkpoint(
        alert_counts.filter(F.col("count") > max_folded).select("city")
    )
    if skewed_cities.isEmpty():
        sent = _throttle_by_fold(alerts, cooldown)
    else:
        skewed_cities = broadcast_if_small(skewed_cities)
        sent = _throttle_by_fold(
            alerts.join(skewed_cities, "city", "left_anti"), cooldown
        ).unionByName(
            _throttle_by_pointer_doubling(
                alerts.join(skewed_cities, "city", "left_semi"), cooldown
            )
        )

    # A city sends at most three alerts per cooldown period, so the window partitions are small.
    window = Window.partitionBy("city").orderBy("observed_at")
    previous_rank = F.lag("rank").over(window)
    reason = (
        F.when(previous_rank.isNull(), "first")
        .when(F.col("rank") > previous_rank, "escalation")
        .otherwise("reminder")
    )
    suppressed_count = F.col("remaining") - F.lead("remaining", 1, 0).over(window) - 1
    return sent.select(
        "city",
        "observed_at",
        "ingest_seq",
        *alias_columns(
            alert_level=level_name("rank"), reason=reason, held_back=suppressed_count
        ),
    )


def _throttle_by_fold(alerts: DataFrame, cooldown: timedelta) -> DataFrame:
    """Return the alerts to send. `remaining` counts each alert and all later alerts for its city."""

    def append_unless_throttled(sent: Column, alert: Column) -> Column:
        last_sent = F.element_at(sent, -1)
        cooldown_elapsed = alert["observed_at"] >= add_interval(
            last_sent["observed_at"], cooldown
        )
        is_escalation = alert["rank"] > last_sent["rank"]
        return F.when(
            cooldown_elapsed | is_escalation, F.concat(sent, F.array(alert))
        ).otherwise(sent)

    newest_first = Window.partitionBy("city").orderBy(F.desc("observed_at"))
    return (
        alerts.withColumn("remaining", F.row_number().over(newest_first).cast("long"))
        .groupBy("city")
        .agg(F.sort_array(F.collect_list(F.struct(*_SENT_COLUMNS[1:]))).alias("alerts"))
        .select(
            "city",
            F.inline(
                F.aggregate("alerts", F.slice("alerts", 1, 1), append_unless_throttled)
            ),
        )
    )


def _throttle_by_pointer_doubling(alerts: DataFrame, cooldown: timedelta) -> DataFrame:
    """Return the same result as `_throttle_by_fold` without processing a whole city in one task.

    Each iteration doubles both the resolved prefix of the chain and the distance each pointer spans.
    """
    linked_alerts = checkpoint(_with_successors(checkpoint(alerts), cooldown))
    join_keys = ["city", "observed_at"]
    pointers = linked_alerts.select(*join_keys, "next_at").filter(
        F.col("next_at").isNotNull()
    )
    sent = checkpoint(
        linked_alerts.groupBy("city").agg(F.min("observed_at").alias("observed_at"))
    )
    while True:
        sent_keys = broadcast_if_small(sent)
        successors = checkpoint(
            pointers.join(sent_keys, join_keys)
            .select("city", "next_at")
            .toDF(*join_keys)
        )
        if successors.isEmpty():
            return linked_alerts.join(sent_keys, join_keys, "left_semi").select(
                *_SENT_COLUMNS
            )
        sent = sent.unionByName(successors)
        next_pointers = pointers.toDF("city", "next_at", "after_next_at")
        doubled = pointers.join(next_pointers, ["city", "next_at"])
        pointers = checkpoint(
            doubled.select(*join_keys, F.col("after_next_at").alias("next_at"))
        )


def _with_successors(alerts: DataFrame, cooldown: timedelta) -> DataFrame:
    """Add `remaining` and `next_at`, the time of the next alert that is more severe or past the cooldown."""
    observed_at = F.col("observed_at")
    rank = F.col("rank")
    first_at_cols = {level: f"first_{level}_at" for level in (WARNING, SEVERE)}
    alert_rows = alerts.withColumns(
        {
            "at": observed_at,
            "remaining": F.lit(1),
            "first_at": observed_at,
            **{
                name: F.when(rank >= level, observed_at)
                for level, name in first_at_cols.items()
            },
        }
    )
    probe_rows = alerts.select(
        "city", "observed_at", add_interval(observed_at, cooldown).alias("at")
    )
    aggregates = {
        "remaining": F.sum,
        "first_at": F.min,
        **dict.fromkeys(first_at_cols.values(), F.min),
    }
    lookahead = with_running_aggregates(
        alert_rows.unionByName(probe_rows, allowMissingColumns=True),
        ["city"],
        "at",
        aggregates,
        backwards=True,
    )
    escalation_times = [
        F.when(rank < level, F.col(name)) for level, name in first_at_cols.items()
    ]
    successor_at = F.when(rank.isNull(), F.col("first_at")).otherwise(
        F.least(*escalation_times)
    )
    return lookahead.groupBy("city", "observed_at").agg(
        *[F.max(name).alias(name) for name in _SENT_COLUMNS[2:]],
        F.min(successor_at).alias("next_at"),
    )
