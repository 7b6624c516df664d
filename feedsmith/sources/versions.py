"""A table published in versions, of which the newest few stay stored.

Each version is a whole table in a folder of its own, complete once Spark has
written its ``_SUCCESS`` file; a load that fails leaves the stored versions as they
were.  A reader notes which version it reads, and that version stays until the
reader is done, or its note is a day old because the reader was lost.

Publishing removes only versions that the same object published.  ``expired`` lists
those of earlier runs that can go, for whoever looks after the storage.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

LONGEST_READ = 24 * 3600  # seconds


class PublishedTable:
    def __init__(self, spark: SparkSession, path: str, keep: int = 3):
        self.spark, self.path, self.keep, self.made = spark, path, keep, set()
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs

    def _at(self, name: str):
        path = self._hadoop.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _listed(self, name: str) -> list:
        files, path = self._at(name)
        return list(files.listStatus(path)) if files.exists(path) else []

    def versions(self) -> list[int]:
        """Numbers of the stored versions, ascending."""
        found = [int(m[1]) for status in self._listed("versions") if (m := re.fullmatch(r"version=(\d+)", status.getPath().getName()))]
        return sorted(n for n in found if self._exists(f"versions/version={n}/_SUCCESS"))

    def _exists(self, name: str) -> bool:
        files, path = self._at(name)
        return files.exists(path)

    def publish(self, rows: DataFrame) -> int:
        """Write ``rows`` as the next version, then remove old ones."""
        taken = [int(m[1]) for status in self._listed("versions") if (m := re.fullmatch(r"version=(\d+)", status.getPath().getName()))]
        number = max(taken, default=0) + 1  # not that of a load that failed
        rows.write.parquet(f"{self.path}/versions/version={number}")
        self.made.add(number)
        for old in self.expired():
            if old in self.made:
                files, path = self._at(f"versions/version={old}")
                files.delete(path, True)
                self.made.remove(old)
        return number

    def expired(self) -> list[int]:
        """Versions older than the newest ones that no reader holds."""
        since = (time.time() - LONGEST_READ) * 1000
        held = {int(status.getPath().getName().split("-")[0]) for status in self._listed("readers") if status.getModificationTime() > since}
        return [n for n in self.versions()[:-self.keep] if n not in held]

    def version(self, number: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/versions/version={number}")

    @contextmanager
    def reader(self) -> Iterator[DataFrame]:
        """The newest version, which stays stored until the block ends."""
        number = self.versions()[-1]
        files, note = self._at(f"readers/{number}-{uuid.uuid4().hex}")
        files.create(note).close()
        try:
            yield self.version(number)
        finally:
            files.delete(note, False)
