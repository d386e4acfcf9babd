"""Long-term observation archive with incremental loading from the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_columns
from skyledger.operators.messages import decode
from skyledger.operators.readings import is_usable
from skyledger.schemas import OBSERVATION, TIMESTAMP, schema
from skyledger.sources.scratch import checkpoint
from skyledger.sources.store import LINEAGE_COLUMNS
from skyledger.sources.tableset import Table, TableSet, Version

OBSERVATIONS = Table(
    "observations",
    schema(received_at=TIMESTAMP, **OBSERVATION, **LINEAGE_COLUMNS),
    dated_by="observed_at",
)
_DEDUP_KEYS = ["city", "observed_at"]
_MESSAGE_POSITION_COLUMNS = ["msg_timestamp", "msg_offset", "msg_partition"]


class Archive(TableSet):
    """Append-only archive of observations, partitioned by day."""

    def add(self, readings_df: DataFrame) -> Version:
        """Append the usable readings without deduplicating them."""
        base_version = self.latest()
        return self.commit(
            base_version,
            [base_version.append(OBSERVATIONS, readings_df.filter(is_usable()))],
        )

    def catch_up(self, messages_df: DataFrame) -> DataFrame:
        """Insert the latest message for each (city, observed_at) key missing from the archive.

        Only the day partitions covered by the messages are read. Returns one row per incoming key,
        with its `message_count` and a `was_stored` flag indicating whether it was already archived.
        """
        base_version = self.latest()
        value_columns = [name for name in OBSERVATION if name not in _DEDUP_KEYS]
        incoming_df = checkpoint(
            decode(messages_df)
            .filter(is_usable())
            .groupBy(*_DEDUP_KEYS)
            .agg(
                *alias_columns(
                    last=F.max(F.struct(*_MESSAGE_POSITION_COLUMNS, *value_columns)),
                    message_count=F.count("*"),
                )
            )
            .select(*_DEDUP_KEYS, "last.*", "message_count")
        )
        stored_keys_df = base_version.read(
            OBSERVATIONS, base_version.days_touched(OBSERVATIONS, incoming_df)
        ).select(*_DEDUP_KEYS)
        matched_keys_df = stored_keys_df.join(
            incoming_df, _DEDUP_KEYS, "left_semi"
        ).distinct()
        flagged_df = checkpoint(
            incoming_df.join(
                matched_keys_df.withColumn("was_stored", F.lit(True)),
                _DEDUP_KEYS,
                "left",
            ).fillna(False, ["was_stored"])
        )
        inserts_df = flagged_df.filter(~F.col("was_stored")).withColumn(
            "received_at", F.col("msg_timestamp")
        )
        self.commit(base_version, [base_version.append(OBSERVATIONS, inserts_df)])
        return flagged_df
