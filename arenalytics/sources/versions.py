"""Small result tables that are replaced as a whole while others read them.

Each version is a folder of its own, named by a growing number, and counts once its
write has finished.  Readers take the newest finished version, so they never meet a
missing or half-written table, and a writer that repeats a step replaces only the
version of that step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenalytics.session import path_exists


class VersionedTable:
    """Versions of one table under ``path``.

    A writer deletes the versions that it has written itself once ``keep`` newer ones
    exist; versions of earlier runs stay.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 3):
        self.spark, self.path, self.keep = spark, path, keep
        self._written: list[int] = []

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def versions(self) -> list[int]:
        """Numbers of all finished versions, in order."""
        if not path_exists(self.spark, self.path):
            return []
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        system = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in system.listStatus(folder)]
        numbers = sorted(int(name.removeprefix("version=")) for name in names if name.startswith("version="))
        return [n for n in numbers if path_exists(self.spark, f"{self._folder(n)}/_SUCCESS")]

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest version, or the newest one older than ``before``; None without any."""
        found = [n for n in self.versions() if before is None or n < before]
        return self.spark.read.parquet(self._folder(found[-1])) if found else None

    def write(self, rows: DataFrame, version: int) -> None:
        """Write ``rows`` as ``version``, replacing an earlier try of it."""
        rows.write.mode("overwrite").parquet(self._folder(version))
        self._written = [n for n in self._written if n != version] + [version]
        while len(self._written) > self.keep:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(self._folder(self._written.pop(0)))
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
