"""The weather store: current conditions, 24 hours of history and 24 hours of alerts.

Batch loads and the streaming consumer may take turns writing to the same store. They share one id
sequence and one arrival order, based on `load_number`, which increments whenever the writer
switches between batch and streaming.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.alerts import raises_alert
from skyledger.operators.ordered import with_global_row_number
from skyledger.operators.readings import (
    filter_alerts,
    enrich,
    is_usable,
    last_by,
    last_by_hash_agg,
    latest_per_city,
    with_alert_message,
)
from skyledger.operators.skew import broadcast_if_small
from skyledger.operators.tables import WeatherTables, observed_since
from skyledger.rules import ALERT_RULES, RETENTION, AlertRules
from skyledger.schemas import (
    ALERT_COLUMNS,
    CURRENT_COLUMNS,
    HISTORY_COLUMNS,
    INT,
    LONG,
    READINGS,
    TIMESTAMP,
    schema,
)
from skyledger.sources.scratch import checkpoint
from skyledger.sources.tableset import Change, Table, TableSet, Version

# Source of each stored row. Messages populate the first three columns, archived readings the last.
LINEAGE_COLUMNS = {
    "msg_timestamp": TIMESTAMP,
    "msg_offset": LONG,
    "msg_partition": LONG,
    "ingest_seq": LONG,
}

_METADATA_COLUMNS = {"load_number": INT, **LINEAGE_COLUMNS}
_MAX_ID = 2**63 - 1

# The two orderings for selecting a city's current row.
BY_ARRIVAL = tuple(_METADATA_COLUMNS)
BY_OBSERVATION_TIME = ("observed_at", *BY_ARRIVAL)

CURRENT = Table(
    "current_weather",
    schema(**CURRENT_COLUMNS, **_METADATA_COLUMNS),
    fold=partial(last_by, keys=["city"], order=BY_ARRIVAL),
)
_log = partial(Table, dated_by="observed_at", clustered_by=("city",))
HISTORY = _log("weather_history", schema(**HISTORY_COLUMNS, **_METADATA_COLUMNS))
ALERTS = _log("weather_alerts", schema(**ALERT_COLUMNS, **_METADATA_COLUMNS))
UNUSABLE_READINGS = Table("unusable_readings", READINGS)
WEATHER_TABLES = (CURRENT, HISTORY, ALERTS)
LOGS = (HISTORY, ALERTS)


def read_weather_tables(
    version: Version, since: datetime | None = None
) -> WeatherTables:
    """Read the three weather tables at `version`, without their metadata columns.

    If `since` is given, filter the logs to rows from that time on and prune earlier partitions.
    """

    def read_log(table: Table) -> DataFrame:
        if since is None:
            return version.read(table)
        return observed_since(
            version.read(table, version.days_since(table, since)), since
        )

    dfs = (version.read(CURRENT), read_log(HISTORY), read_log(ALERTS))
    return WeatherTables(*(df.drop(*_METADATA_COLUMNS) for df in dfs))


def load_number(base: Version, streamed: bool) -> int:
    """Return the load number for new rows: even for the streaming consumer, odd for batch loads."""
    previous = base.counters.get("load_number", 0)
    return previous + previous % 2 if streamed else previous | 1


def last_id(base: Version) -> int:
    """Return the highest id assigned in the logs, even if its row has since expired."""
    return base.counters.get("last_id", 0)


def reserve_ids(base: Version, max_id: int, streamed: bool) -> Change:
    """Return a change recording that a load has used the ids up to and including `max_id`."""
    if max_id > _MAX_ID:
        raise OverflowError(f"The store at {base.root.path} has run out of ids")
    return base.note(HISTORY, last_id=max_id, load_number=load_number(base, streamed))


def extract_alerts(enriched_df: DataFrame, rules: AlertRules) -> DataFrame:
    """Return the history rows that raise an alert, with their alert messages."""
    return with_alert_message(enriched_df.filter(raises_alert(rules)), rules)


def expire_logs(
    base: Version, now: datetime, retention: timedelta = RETENTION
) -> list[Change]:
    """Expire both logs at the same cutoff. Current conditions never expire."""
    return [base.expire(log, now.astimezone(UTC) - retention) for log in LOGS]


def get_merge_actions(before: Version, after: Version) -> DataFrame:
    """Return the current table at `after`, with each city's merge action relative to `before`."""
    lineage = F.struct(*LINEAGE_COLUMNS)
    previous_df = before.read(CURRENT).select("city", lineage.alias("earlier"))
    action = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier") == lineage, "kept")
        .otherwise("replaced")
    )
    joined_df = after.read(CURRENT).join(previous_df, "city", "left")
    return joined_df.select(*CURRENT_COLUMNS, action.alias("merge_action"))


def _enrich_batch_load(
    base: Version, readings: DataFrame, rules: AlertRules
) -> DataFrame:
    return enrich(readings, rules).withColumn(
        "load_number", F.lit(load_number(base, streamed=False))
    )


def _to_history_rows(
    base: Version, readings: DataFrame, rules: AlertRules, id_offset: int = 0
) -> DataFrame:
    """Convert readings to history rows, using `ingest_seq` plus `id_offset` as the id."""
    return _enrich_batch_load(base, readings, rules).withColumn(
        "id", F.col("ingest_seq") + id_offset
    )


def _append_logs(base: Version, readings: DataFrame, rules: AlertRules) -> list[Change]:
    """Append readings to both logs, offsetting their ids past those already assigned."""
    min_seq, max_seq = (
        seq or 0
        for seq in readings.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    )
    id_offset = max(0, last_id(base) + 1 - min_seq) if "last_id" in base.counters else 0
    id_reservation = reserve_ids(base, max_seq + id_offset, streamed=False)
    history_df = _to_history_rows(base, readings, rules, id_offset)
    return [
        base.append(HISTORY, history_df),
        base.append(ALERTS, extract_alerts(history_df, rules)),
        id_reservation,
    ]


class WeatherStore(TableSet):
    """The store and its batch operations. Each operation is one commit and returns its version."""

    def tables(self, since: datetime | None = None) -> WeatherTables:
        """Read the three tables at the latest commit; they are empty if the store does not exist yet."""
        return read_weather_tables(self.latest(), since)

    def create(self) -> Version:
        """Create any missing tables. Idempotent, so it is safe to call on every startup."""
        base = self.latest()
        missing = [table for table in WEATHER_TABLES if table.name not in base.parts]
        for table in missing:
            self.root.make(table.name)
        return (
            self.commit(base, [Change(table) for table in missing]) if missing else base
        )

    def load(
        self,
        readings: DataFrame,
        now: datetime | None = None,
        rules: AlertRules = ALERT_RULES,
    ) -> Version:
        """Load readings into all three tables and quarantine unusable ones. With `now`, also expire the logs."""
        base = self.latest()
        usable_df = readings.filter(is_usable())
        changes = [
            base.append(
                CURRENT, _enrich_batch_load(base, latest_per_city(usable_df), rules)
            ),
            *_append_logs(base, usable_df, rules),
            base.append(UNUSABLE_READINGS, readings.filter(~is_usable())),
        ]
        return self.commit(base, changes + (expire_logs(base, now) if now else []))

    def load_logs(
        self, readings: DataFrame, rules: AlertRules = ALERT_RULES
    ) -> Version:
        """Append readings to both logs without validation, leaving the current table unchanged."""
        base = self.latest()
        return self.commit(base, _append_logs(base, readings, rules))

    def backfill(
        self, readings: DataFrame, now: datetime, rules: AlertRules = ALERT_RULES
    ) -> Version:
        """Rebuild all tables from an archive. They are overwritten, so a rerun creates no duplicates.

        The archive is much larger than the retained data, so the alerts and the last id are
        derived from the newly written tables.
        """
        base = self.latest()
        usable_df = readings.filter(is_usable())
        changes = [
            base.replace(
                CURRENT, _enrich_batch_load(base, latest_per_city(usable_df), rules)
            ),
            base.replace(HISTORY, _to_history_rows(base, usable_df, rules)),
            base.replace(UNUSABLE_READINGS, readings.filter(~is_usable())),
        ]

        def rebuild_alerts_and_reserve_ids(staged: Version) -> list[Change]:
            # The last reading to arrive is its city's current row, even if it has expired from the history.
            (max_seq,) = staged.read(CURRENT).agg(F.max("ingest_seq")).first()
            id_reservation = reserve_ids(staged, max_seq or 0, streamed=False)
            return [
                staged.replace(ALERTS, extract_alerts(staged.read(HISTORY), rules)),
                id_reservation,
            ]

        return self.commit(
            base, changes + expire_logs(base, now), then=rebuild_alerts_and_reserve_ids
        )

    def restore_current(
        self, snapshot: DataFrame, rules: AlertRules = ALERT_RULES
    ) -> Version:
        """Restore the current table from a snapshot with one observation per city."""
        base = self.latest()
        return self.commit(base, [base.replace(CURRENT, enrich(snapshot, rules))])

    def merge_current(
        self,
        readings: DataFrame,
        order: Sequence[str] = BY_ARRIVAL,
        rules: AlertRules = ALERT_RULES,
    ) -> Version:
        """Upsert usable readings into the current table only, keeping each city's latest row by `order`."""
        base = self.latest()
        source_order = [name for name in order if name in readings.columns]
        latest_df = last_by_hash_agg(
            readings.filter(is_usable()), ["city"], source_order
        )
        combined_df = base.read(CURRENT).unionByName(
            _enrich_batch_load(base, latest_df, rules).to(CURRENT.schema)
        )
        counter_update = base.note(
            CURRENT, load_number=load_number(base, streamed=False)
        )
        return self.commit(
            base,
            [
                base.replace(CURRENT, last_by(combined_df, ["city"], order)),
                counter_update,
            ],
        )

    def append_numbered_alerts(
        self, readings: DataFrame, rules: AlertRules = ALERT_RULES
    ) -> Version:
        """Append the readings' alerts with sequential ids, starting after the last assigned id."""
        base = self.latest()
        alerts = with_global_row_number(
            filter_alerts(readings, rules),
            ["ingest_seq"],
            "id",
            first=last_id(base) + 1,
        )
        id_reservation = reserve_ids(
            base, last_id(base) + alerts.count(), streamed=False
        )
        return self.commit(
            base,
            [
                base.append(ALERTS, _enrich_batch_load(base, alerts, rules)),
                id_reservation,
            ],
        )

    def retire(self, locations: DataFrame) -> Version:
        """Delete cities missing from `locations` from all three tables, rewriting only affected partitions."""
        base = self.latest()
        stored_cities = reduce(
            DataFrame.union,
            (base.read(table).select("city") for table in WEATHER_TABLES),
        )
        active_cities = locations.select("city").distinct()
        retired_cities = checkpoint(
            stored_cities.dropna().distinct().join(active_cities, "city", "left_anti")
        )
        if retired_cities.isEmpty():
            return base
        retired_cities = broadcast_if_small(retired_cities)
        changes = []
        for table in WEATHER_TABLES:
            deleted_df = base.read(table).join(retired_cities, "city", "left_semi")
            days = base.days_touched(table, deleted_df) if table.dated_by else None
            retained_df = base.read(table, days).join(
                retired_cities, "city", "left_anti"
            )
            changes.append(base.replace(table, retained_df, days))
        return self.commit(base, changes)

    def purge(self, now: datetime, retention: timedelta = RETENTION) -> Version:
        """Expire both logs and physically delete expired rows from the files this instance wrote.

        Files from earlier runs are neither deleted nor rewritten. Their expired rows are filtered on
        read, and `leftovers` lists each of their directories once its entire day has expired.
        """
        base = self.latest()
        cutoff = now.astimezone(UTC) - retention
        version = self.commit(
            base, [base.purge(log, cutoff, self._own) for log in LOGS]
        )
        self.vacuum()
        return version
