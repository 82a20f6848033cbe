"""Dropping redelivered match messages from the stream.

Two messages are copies when their ``match_id`` and ``ingestion_timestamp``
are equal: a broker redelivery, not a new version of the match.  Real
updates carry a new ingestion time and all survive, however late they arrive.

Each micro-batch keeps the first arrival of every copy group (smallest broker
timestamp, then partition, offset), drops the groups that an earlier batch
has written within the last hour of broker time, and writes the rest to a
folder of its own batch.  A batch that is repeated after a failure replaces its
folder, so nothing is lost or doubled.  What has been seen is read from the
output itself, but only from folders whose newest message is within that hour, so
a batch reads about one hour of keys.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arenalytics.functions.messages import raw_text
from arenalytics.operators import decode
from arenalytics.sources.versions import VersionedTable
from arenalytics.streaming.ingest import Trigger

COPY_WINDOW = "1 hour"


def message_keys(messages: DataFrame) -> DataFrame:
    """Match-topic JSON objects as (match_id, ingestion_timestamp, broker
    position, value text)."""
    staged = decode.with_record(decode.on_topic(messages, decode.MATCH_TOPIC), decode.MATCH_FIELDS)
    return staged.where("_is_object").select(
        F.col("_record.match_id").alias("match_id"),
        F.col("_record.ingestion_timestamp").alias("ingestion_timestamp"),
        "timestamp", "partition", "offset",
        raw_text("value").alias("value"),
    )


def first_arrivals(keyed: DataFrame) -> DataFrame:
    """The earliest message of each copy group.  Every map task forwards one row
    per group, so a group of any size is cut down before the shuffle."""
    order = Window.partitionBy("match_id", "ingestion_timestamp").orderBy("timestamp", "partition", "offset")
    return keyed.withColumn("_turn", F.row_number().over(order)).where("_turn = 1").drop("_turn")


def not_seen(rows: DataFrame, seen: DataFrame, window: str = COPY_WINDOW) -> DataFrame:
    """Rows whose copy group is not in ``seen`` up to ``window`` before them."""
    earlier = seen.select(
        F.col("match_id").alias("_match"), F.col("ingestion_timestamp").alias("_ingested"), F.col("timestamp").alias("_first")
    )
    copy = (
        F.col("match_id").eqNullSafe(F.col("_match"))
        & F.col("ingestion_timestamp").eqNullSafe(F.col("_ingested"))
        & (F.col("timestamp") <= F.col("_first") + F.expr(f"INTERVAL {window}"))
    )
    return rows.join(earlier, copy, "left_anti")


def start_stream_dedup(messages: DataFrame, out: str, trigger: Trigger = Trigger(),
                       window: str = COPY_WINDOW) -> StreamingQuery:
    """Append match messages without redeliveries to ``out/deduplicated``."""
    target = f"{out}/deduplicated"
    # Newest broker time of each batch, so that only folders within the window are opened.
    times = VersionedTable(messages.sparkSession, f"{out}/batch_times")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows, earlier = first_arrivals(batch), times.read(before=batch_id)
            micros = F.unix_micros("timestamp")
            oldest, newest = batch.agg(F.min(micros), F.max(micros)).first()
            if earlier is not None and oldest is not None:
                within = F.timestamp_micros("newest") >= F.timestamp_micros(F.lit(oldest)) - F.expr(f"INTERVAL {window}")
                near = earlier.where(within).select("batch").collect()
                if near:
                    seen = spark.read.schema(batch.schema).parquet(*[f"{target}/batch={row.batch}" for row in near])
                    rows = not_seen(rows, seen, window)
            rows.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
            if newest is not None:
                time = spark.createDataFrame([(batch_id, newest)], "batch long, newest long")
                times.write((time if earlier is None else earlier.union(time)).coalesce(1), batch_id)
        finally:
            batch.unpersist()

    writer = message_keys(messages).writeStream.foreachBatch(write).queryName("stream_dedup")
    return trigger.apply(writer.option("checkpointLocation", f"{out}/_checkpoints/stream_dedup")).start()
