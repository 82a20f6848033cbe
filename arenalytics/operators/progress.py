"""Stream progress reports as tables.

Each report is the JSON of one micro-batch's progress.  Missing numbers
default to 0, a missing batch id and sink row count to -1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.schemas import PROGRESS_SCHEMA


def parsed_reports(progress_log: DataFrame) -> DataFrame:
    """``query_name``, ``logged_at`` and the parsed report ``r``."""
    return progress_log.select("query_name", "logged_at", F.from_json("progress", PROGRESS_SCHEMA).alias("r"))


def _zero(c: str, kind: str = "long") -> F.Column:
    return F.coalesce(F.col(c), F.lit(0).cast(kind))


def report_columns() -> dict[str, F.Column]:
    return {
        "run_id": F.col("r.runId"),
        "batch_id": F.coalesce(F.col("r.batchId"), F.lit(-1).cast("long")),
        "num_input_rows": _zero("r.numInputRows"),
        "input_rows_per_second": _zero("r.inputRowsPerSecond", "double"),
        "processed_rows_per_second": _zero("r.processedRowsPerSecond", "double"),
        "duration_ms": F.coalesce(F.col("r.durationMs")["triggerExecution"], F.lit(0).cast("long")),
        "sink_rows": F.coalesce(F.col("r.sink.numOutputRows"), F.lit(-1).cast("long")),
    }


def batch_row_counts(progress_log: DataFrame) -> DataFrame:
    """Row count of each micro-batch and the topic its first source reads."""
    c = report_columns()
    description = F.try_element_at(F.col("r.sources"), F.lit(1))["description"]
    topic = F.nullif(F.regexp_extract(description, r"Subscribe\[([^\]]*)\]", 1), F.lit(""))
    return parsed_reports(progress_log).select(
        "query_name", c["run_id"].alias("run_id"), c["batch_id"].alias("batch_id"),
        c["num_input_rows"].alias("record_count"), topic.alias("topic"),
    )


def progress_report(progress_log: DataFrame, keep: int = 5) -> DataFrame:
    """The ``keep`` latest reports per query, one row per report and source
    (one row with NULL source fields when a report has no sources)."""
    c = report_columns()
    reports = parsed_reports(progress_log).withColumns({k: v for k, v in c.items()})
    w = Window.partitionBy("query_name").orderBy(F.col("logged_at").desc(), F.col("batch_id").desc())
    latest = reports.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= keep)
    exploded = latest.select("*", F.explode_outer("r.sources").alias("s"))
    return exploded.select(
        "query_name", "batch_id", "logged_at", "num_input_rows", "input_rows_per_second",
        "processed_rows_per_second", "duration_ms",
        F.col("s.description").alias("source"), F.col("s.startOffset").alias("start_offset"),
        F.col("s.endOffset").alias("end_offset"), "sink_rows",
    )


def backlog_alerts(progress_log: DataFrame, ratio_num: int = 4, ratio_den: int = 5) -> DataFrame:
    """Reports where input arrived faster than it was processed: input rate
    above 0 and processed rate below ratio x input rate (default 0.8).  The
    ratio is compared as integers multiplied through, so 80 of 100 is not
    behind and 79 is."""
    c = report_columns()
    r = parsed_reports(progress_log).withColumns({k: v for k, v in c.items()})
    inp, done = F.col("input_rows_per_second"), F.col("processed_rows_per_second")
    behind = (inp > 0) & (done * ratio_den < inp * ratio_num)
    return r.where(behind).select(
        "query_name", "batch_id", "logged_at", "input_rows_per_second", "processed_rows_per_second"
    )
