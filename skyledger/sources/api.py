"""Poll the weather API from the executors, with one request per roster.

This module only lands raw responses, including failures. The producer validates and publishes
them separately, so a poll can be inspected and replayed later.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.operators.ordered import with_global_row_number
from skyledger.operators.polls import build_requests
from skyledger.schemas import POLL_RESPONSES
from skyledger.sources.files import Folder

TIMEOUT_SECONDS = 30
# Maps each API query parameter to its column in the requests DataFrame.
PARAMETERS = {
    "latitude": "latitudes",
    "longitude": "longitudes",
    "current": "current_metrics",
    "timezone": "timezone_param",
}


def poll(
    locations: DataFrame, url: str, first_poll_id: int, open_url=urlopen
) -> DataFrame:
    """Query the API at `url` for each roster and return rows with the `POLL_RESPONSES` schema.

    Poll IDs start at `first_poll_id`. Requests are sent whenever the result is evaluated, so write
    it once and read it back. Requests that receive no response have a null status and body.
    """
    response_schema = to_arrow_schema(POLL_RESPONSES)

    def fetch_response(request: dict) -> dict:
        query = urlencode(
            {name: request[column] for name, column in PARAMETERS.items()}
        )
        try:
            with open_url(f"{url}?{query}", timeout=TIMEOUT_SECONDS) as response:
                status, body = response.status, response.read().decode(errors="replace")
        except HTTPError as error:
            status, body = error.code, None
        except (OSError, HTTPException):
            status = body = None
        return {
            **request,
            "fetched_at": datetime.now(UTC),
            "http_status": status,
            "body": body,
        }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(fetch_response, batch.to_pylist())), response_schema
            )

    requests_df = with_global_row_number(
        build_requests(locations), ["roster_id"], "poll_id", first_poll_id
    )
    # Requests are small but slow, so repartition by core count rather than data size.
    num_partitions = locations.sparkSession.sparkContext.defaultParallelism
    return requests_df.repartition(num_partitions, "poll_id").mapInArrow(
        fetch_partition, POLL_RESPONSES
    )


def land_responses(
    locations: DataFrame, url: str, landing_path: str, open_url=urlopen
) -> None:
    """Poll each roster once and atomically write the responses to `landing_path`.

    Each batch directory is named after its highest poll ID, and the next batch continues from that ID.
    """
    landing_dir = Folder(locations.sparkSession, landing_path)
    last_poll_id = max(map(int, filter(str.isdigit, landing_dir.list())), default=0)
    staging_name = f"_draft-{uuid4().hex}"
    poll(locations, url, last_poll_id + 1, open_url).write.parquet(
        landing_dir / f"{staging_name}/responses"
    )
    if row_count := locations.sparkSession.read.parquet(
        landing_dir / f"{staging_name}/responses"
    ).count():
        landing_dir.rename(
            f"{staging_name}/responses", f"{last_poll_id + row_count:018d}"
        )
    landing_dir.remove(staging_name)
