"""Default reference timestamps for the queries."""

from datetime import UTC, datetime

from skyledger.functions.times import DAY, HOUR, MINUTE

# Snapshot time of the sample feed.
NOW = datetime(2025, 3, 14, 15, tzinfo=UTC)
ARCHIVE_START = datetime(2025, 3, 11, tzinfo=UTC)
# Cutoff that splits the archive into two loads.
SECOND_LOAD_FROM = datetime(2025, 3, 13, tzinfo=UTC)
# Time at which the recovery scenarios interrupt the topic.
INTERRUPTED_AT = NOW - 12 * HOUR
# Readings from this time onward are loaded only after the consumer has run against the store.
CATCH_UP_FROM = NOW - 10 * MINUTE
# Live dashboard refresh times during the topic replay.
REFRESHED_AT = (NOW - 29 * HOUR, INTERRUPTED_AT, NOW)
# Train/test split: models are trained on earlier readings and evaluated on the last day.
TRAIN_BEFORE = NOW - DAY
