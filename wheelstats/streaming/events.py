"""Usage events emitted continuously from the chart request log.

The event derivation has no state, so the stream goes straight to Spark's
JSON file sink, whose commit log makes every request row's events appear
exactly once even when the query restarts from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wheelstats import schemas
from wheelstats.operators.requests import nest_properties, package_requested_events
from wheelstats.session import use_utc
from wheelstats.sources import files


def start_usage_events(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the event stream over the request-log files arriving in ``source``."""
    use_utc(spark)
    rows = files.stream(spark, source, schemas.PAGE_REQUESTS, max_files_per_trigger)
    events = nest_properties(package_requested_events(rows))
    return (
        events.writeStream.format("json")
        .option("ignoreNullFields", "false")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
        .trigger(availableNow=True)
        .start()
    )


def read_usage_events(spark: SparkSession, sink: str) -> DataFrame:
    """The committed events of the sink, flattened."""
    return spark.read.schema(schemas.USAGE_EVENT).json(sink).select(
        "event", "distinct_id", "properties.*"
    )
