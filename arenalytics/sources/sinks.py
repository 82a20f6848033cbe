"""Writing datasets, exports, document collections and serving tables.

Writers run on the executors (no rows pass through the Spark driver) and report
the number of rows written through an ``Observation`` gathered during the
same write, so counting costs no second pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from arenalytics.session import materialize

# Documents keep timestamps to the microsecond (the default JSON format
# stops at milliseconds).
DOCUMENT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_dataset(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    replace_partitions: bool = False,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> int:
    """Write ``df`` to ``path`` and return the number of rows written.

    ``mode='overwrite'`` replaces the dataset; with ``replace_partitions``
    only the partitions present in ``df`` are replaced (dynamic partition
    overwrite), so a rerun for some dates leaves other dates alone.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode).format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)
    return int(obs.get.get("rows", 0))


def read_dataset(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a written dataset; with ``schema`` given, partition columns keep
    their declared types instead of inferred ones."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def dataset_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a Parquet dataset."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def export_csv(df: DataFrame, path: str) -> int:
    """Export a report as CSV files: UTF-8, header row, comma separated,
    quotes only around values that need them, NULL as an empty field."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        observed.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quoteAll", False)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .option("timestampFormat", DOCUMENT_TIMESTAMP_FORMAT)
        .csv(path)
    )
    return int(obs.get.get("rows", 0))


def read_csv_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back with every column as text.

    An empty field is NULL; a quoted empty field is an empty text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.option("header", True).option("escape", '"').option("multiLine", True)
        .option("nullValue", "\u0001").option("emptyValue", "")
        .schema(schema).csv(path)
    )


def replace_collection(df: DataFrame, path: str, id_column: str | None = None) -> int:
    """Replace a document collection (JSON lines under ``path``) with the
    rows of ``df`` and return the number of documents loaded.

    With ``id_column`` each document gets ``_id`` = that column as text.  An
    empty input leaves the target unchanged and reports 0, so a failed
    upstream job cannot wipe a collection.  Loading the same input twice
    gives the same collection.  The rows are computed once, into the shared
    folder, before the collection is touched.
    """
    if id_column is not None:
        df = df.select(F.col(id_column).cast("string").alias("_id"), *df.columns)
    ready = materialize(df)
    if ready.isEmpty():
        return 0
    return write_dataset(ready, path, fmt="json", options={"timestampFormat": DOCUMENT_TIMESTAMP_FORMAT, "ignoreNullFields": "false"})


def read_collection(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", DOCUMENT_TIMESTAMP_FORMAT).json(path)


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> int:
    """Truncate-and-insert into an existing relational table over JDBC.

    ``truncate`` keeps the table definition (indexes, defaults) and removes
    only the rows; partitions insert in parallel.  Any failure raises.
    Returns the row count read back from the table after the load.
    """
    props = dict(properties or {})
    df.write.option("truncate", "true").mode("overwrite").jdbc(url, table, properties=props)
    counted = df.sparkSession.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {table}) loaded", properties=props)
    return int(counted.first()[0])


def publish_messages(df: DataFrame, target: str | dict[str, str]) -> int:
    """Publish ``key``/``value`` text messages.

    ``target`` is either Kafka producer options (a dict with at least
    ``kafka.bootstrap.servers`` and ``topic``) or a folder path, where the
    messages land as Parquet in the same key/value shape.
    """
    msgs = df.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    if isinstance(target, dict):
        obs = Observation()
        msgs.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("kafka").options(**target).save()
        return int(obs.get.get("rows", 0))
    return write_dataset(msgs, target)
