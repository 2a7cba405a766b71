"""Continuous ingest: apply deliveries to the store as they arrive.

Arriving deliveries are read with Structured Streaming from a folder of
Parquet files, each holding the landing-file rows of complete deliveries (the
landing area's file listing, written when a delivery folder is complete).
Every micro-batch applies its deliveries with `apply_deliveries`, in name
order, against the store at `root`. It takes all that have arrived since the
last one, so a backlog costs one pass over the landing lines, however many
deliveries it has.

Exactly-once comes from two records: the stream's checkpoint says which
arrival files were processed, and the store's ledger says which deliveries
took effect. A batch that is replayed after a stop finds its deliveries in
the ledger (or rewrites the same symbol folders with the same rows, if it
stopped before the ledger was appended), so no delivery is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake.plans.store_jobs import apply_deliveries
from barlake.schema import IncompleteDelivery

LANDING_FILES_SCHEMA = (
    "file_id bigint, delivery string, path string, name string, size_bytes bigint, modified_at timestamp_ntz"
)


def start_landing_stream(
    spark: SparkSession,
    arrivals: str,
    lines: str,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream over the arrival folder `arrivals`.

    `lines` is the path of the landing-lines table, which every batch reads anew:
    the text of later deliveries arrives after the stream has started.
    With `available_now` the stream processes what has arrived and stops;
    otherwise it keeps polling. The stream's own checkpoint lives at
    `checkpoint`, a folder on shared storage. `files_per_batch` limits the arrival
    files of a micro-batch; each batch reads the landing lines again.

    If a delivery is incomplete, those before it by name take effect, and the
    stream stops with IncompleteDelivery.
    """
    reader = spark.readStream.schema(LANDING_FILES_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        text = batch.sparkSession.read.parquet(lines)
        try:
            apply_deliveries(batch.sparkSession, batch, text, root)
        except IncompleteDelivery as missing:
            apply_deliveries(batch.sparkSession, batch.where(F.col("delivery") < missing.delivery), text, root)
            raise

    writer = reader.parquet(arrivals).writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
