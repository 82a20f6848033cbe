"""Live feed key figures per game mode, updated as vendor messages arrive.

A streaming aggregation keyed by game mode: its state is one row per mode,
so it stays small whatever the message volume.  After every micro-batch the
complete result replaces the output table; rewriting the whole (small)
result makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from arenalytics.operators import vendor
from arenalytics.streaming.ingest import Trigger


def live_feed_kpis(messages: DataFrame) -> DataFrame:
    return vendor.feed_kpis_by_mode(vendor.flatten_raw_matches(messages))


def start_live_feed_kpis(messages: DataFrame, out: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    target = f"{out}/live_feed_kpis"

    def replace_result(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (
        live_feed_kpis(messages)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out}/_checkpoints/live_feed_kpis")
        .queryName("live_feed_kpis")
        .foreachBatch(replace_result)
    )
    return trigger.apply(writer).start()
