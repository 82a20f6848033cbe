"""Latest-version tables that grow load by load.

The table is split into parts by a hash of its keys.  A load is compared with the
versions that its own parts hold, and only parts in which something changes are
written again, as a whole, into the folder of that load.  A small list says which load
holds the current state of each part.  It is replaced last, so readers see a load
entirely or not at all, and a load that broke off is simply applied again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arenalytics.operators.dedup import VERSION_ORDER, latest_by_key
from arenalytics.session import materialize
from arenalytics.sources.versions import VersionedTable

PARTS = 64
LIST_SCHEMA = "part int, load long, rows long"


@dataclass(frozen=True)
class LoadReport:
    """Keys of a load: new ones, ones that got a later version, and all others."""

    added: int
    replaced: int
    kept: int


class LatestTable:
    """The latest version of each key under ``path``.

    ``parts`` is fixed when the table is created.  Choose it so that one task can hold
    the rows of a part; more parts also leave more of them untouched by a load."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str],
                 order: Sequence[str] = VERSION_ORDER, parts: int = PARTS):
        self.spark, self.path, self.schema, self.keys, self.order, self.parts = spark, path, schema, list(keys), list(order), parts
        self._list = VersionedTable(spark, f"{path}/current")

    def _keyed(self) -> list[Column]:
        """The keys as one value, the part that they belong to, and the whole row."""
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")
        return [F.struct(*self.keys).alias("key"), part.alias("part"), F.struct(*self.schema.names).alias("row")]

    def _places(self) -> dict[int, tuple[int, int]]:
        """Load that holds each part, and the part's rows."""
        current = self._list.read()
        return {} if current is None else {row.part: (row.load, row.rows) for row in current.collect()}

    def _read(self, places: dict[int, tuple[int, int]]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], self.schema)
        folders = [f"{self.path}/load={load}/part={part}" for part, (load, _) in sorted(places.items())]
        # Rows are stored as one struct, so that no column can clash with the part.
        return self.spark.read.schema(StructType().add("row", self.schema)).parquet(*folders).select("row.*")

    def read(self) -> DataFrame:
        """All current rows."""
        return self._read(self._places())

    def count(self) -> int:
        return sum(rows for _, rows in self._places().values())

    def apply(self, load: DataFrame) -> LoadReport:
        """Bring the table up to date with ``load``, any set of versions in any order."""
        places = self._places()
        number = max(self._list.versions(), default=-1) + 1
        newest = latest_by_key(load.select(*self.schema.names), self.keys, self.order).select(*self._keyed())
        known = self._read(places).select(*self._keyed()).select("key", F.struct(*[f"row.{c}" for c in self.order]).alias("known"))
        # A missing value sorts first within a struct, like NULL in the version order.
        version = F.struct(*[f"row.{c}" for c in self.order])
        news = F.when(F.col("known").isNull(), "added").when(version > F.col("known"), "replaced").otherwise("kept")
        judged = materialize(newest.join(known, "key", "left").select("key", "part", "row", news.alias("news")))
        counts = {(row.part, row.news): row["count"] for row in judged.groupBy("part", "news").count().collect()}
        total = {kind: sum(n for (_, k), n in counts.items() if k == kind) for kind in ("added", "replaced", "kept")}
        touched = {p for p, kind in counts if kind != "kept"}
        if touched:
            changed = judged.where("news <> 'kept'")
            old = self._read({p: place for p, place in places.items() if p in touched}).select(*self._keyed())
            rows = old.join(changed.select("key"), "key", "left_anti").select("part", "row").union(changed.select("part", "row"))
            rows.repartition("part").write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/load={number}")
            for p in touched:
                places[p] = number, places.get(p, (0, 0))[1] + counts.get((p, "added"), 0)
            current = [(p, held, n) for p, (held, n) in places.items()]
            self._list.write(self.spark.createDataFrame(current, LIST_SCHEMA).coalesce(1), number)
        return LoadReport(**total)
