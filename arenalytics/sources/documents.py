"""Document collections that are kept up to date by writing only what differs.

A collection is a folder of JSON lines with one sub-folder per load; the newest
document of each ``_id`` counts, and documents that stay equal are never written again.

Equal row counts prove little, so contents are compared.  Both sides are summed up per
range of id hashes in a way that does not depend on row order.  Only ranges whose sums
differ are compared document by document and field by field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from arenalytics.operators.dedup import latest_by_key
from arenalytics.session import materialize, path_exists
from arenalytics.sources.sinks import DOCUMENT_TIMESTAMP_FORMAT

RANGES = 1024
LOAD = "_load"


def documents(rows: DataFrame, id_column: str) -> DataFrame:
    """``rows`` as documents: every column, and ``_id`` = ``id_column`` as text."""
    return rows.select(F.col(id_column).cast("string").alias("_id"), *rows.columns)


class DocumentCollection:
    """Documents with the columns of ``schema`` under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def _stored(self) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField(LOAD, IntegerType())])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("timestampFormat", DOCUMENT_TIMESTAMP_FORMAT).json(self.path)

    def read(self) -> DataFrame:
        """The newest state of every document."""
        return latest_by_key(self._stored(), ["_id"], [LOAD]).drop(LOAD)

    def write(self, rows: DataFrame) -> None:
        """Add new documents and new states of known ones."""
        number = (self._stored().agg(F.max(LOAD)).first()[0] or 0) + 1
        writer = rows.write.option("timestampFormat", DOCUMENT_TIMESTAMP_FORMAT).option("ignoreNullFields", "false")
        writer.json(f"{self.path}/{LOAD}={number}")


def _range() -> Column:
    return F.pmod(F.xxhash64("_id"), F.lit(RANGES)).cast("int")


def differing_ranges(one: DataFrame, other: DataFrame) -> list[int]:
    """Ranges of id hashes in which two tables of documents differ."""

    def sums(rows: DataFrame, sign: int) -> DataFrame:
        # Hashes of equal documents cancel out between the two sides.
        digest = F.xxhash64(*one.columns).cast("decimal(38,0)") * sign
        return rows.select(_range().alias("range"), digest.alias("digest"), F.lit(sign).alias("n"))

    total = sums(one, 1).union(sums(other, -1)).groupBy("range").agg(F.sum("digest").alias("digest"), F.sum("n").alias("n"))
    return [row.range for row in total.where("digest <> 0 OR n <> 0").collect()]


def differences(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Documents of ``source`` that ``loaded`` lacks or has with other contents.

    Returns ``_id``, ``change`` ('added' or 'changed') and ``changed_fields``, the names
    of the fields that differ in ascending order.  NULL equals NULL, and NaN equals NaN."""
    ranges = differing_ranges(source, loaded)
    fields = sorted(name for name in source.columns if name != "_id")

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.where(_range().isin(ranges)).select("_id", F.struct(*fields).alias(name))

    names = [F.when(~F.col(f"new.{f}").eqNullSafe(F.col(f"old.{f}")), f) for f in fields]
    pairs = side(source, "new").join(side(loaded, "old"), "_id", "left")
    added = F.col("old").isNull()
    judged = pairs.select(
        "_id", F.when(added, "added").otherwise("changed").alias("change"),
        F.when(~added, F.concat_ws(",", *names)).alias("changed_fields"),
    )
    return judged.where("change = 'added' OR changed_fields <> ''")


def synchronise(source: DataFrame, collection: DocumentCollection) -> DataFrame:
    """Write the documents of ``source`` that differ from the collection, and return the
    differences.  Raises if any is left afterwards."""
    source = materialize(source)
    found = materialize(differences(source, collection.read()))
    if not found.isEmpty():
        collection.write(source.join(found.select("_id"), "_id", "left_semi"))
        left = differences(source, collection.read()).count()
        if left:
            raise RuntimeError(f"{left} documents in {collection.path} still differ from their source")
    return found
