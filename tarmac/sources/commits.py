"""A table made of named parts whose readers always see one whole state.

Every write puts its rows into a data folder of its own.  A numbered commit
file then says which folder holds each part; it is written aside and renamed
into place, so it exists whole or not at all.  Readers follow the newest commit.
A run that dies before its commit leaves them on the state before.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class CommitLog:
    """The commits and data folders below ``folder``, which any number of tables' readers may share.

    ``part`` is the text column that names the part each row belongs to.
    """

    def __init__(self, spark: SparkSession, folder: str, part: str):
        self.spark, self.folder, self.part = spark, folder.rstrip("/"), part
        self._fs = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, name: str):
        return self._fs.Path(f"{self.folder}/{name}")

    def _files(self):
        return self._path("").getFileSystem(self._conf)

    def commits(self) -> list[int]:
        """Numbers of all commits, oldest first."""
        folder = self._path("commits")
        if not self._files().exists(folder):
            return []
        names = [status.getPath().getName() for status in self._files().listStatus(folder)]
        return sorted(int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit())

    def parts(self, commit: int | None = None) -> dict[str, str]:
        """The data folder of each part, after ``commit`` or the newest one."""
        known = self.commits()
        if not known:
            return {}
        stream = self._files().open(self._path(f"commits/{known[-1] if commit is None else commit:012d}.json"))
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self, schema, commit: int | None = None) -> DataFrame:
        """All live rows, with ``schema``; without a commit there are none."""
        parts = self.parts(commit)
        folders: dict[str, list[str]] = {}
        for part, data in parts.items():
            folders.setdefault(data, []).append(part)
        rows = self.spark.createDataFrame([], schema)
        for data, live in folders.items():
            found = self.spark.read.schema(schema).parquet(f"{self.folder}/{data}")
            rows = rows.unionByName(found.filter(F.col(self.part).isin(live)))
        return rows

    def replace(self, rows: DataFrame, parts: Iterable[str]) -> int:
        """Make ``rows`` the content of ``parts``, all in one step; returns the commit's number.

        A part without rows becomes empty.  Other parts stay as they are.  If
        another writer commits first, nothing changes and this call fails.
        What a failed call has written is removed again.
        """
        before = self.commits()
        number, live = (before[-1] + 1 if before else 0), self.parts(before[-1]) if before else {}
        data = f"data/{uuid.uuid4().hex}"
        try:
            rows.write.parquet(f"{self.folder}/{data}")
            self._publish(number, {**live, **dict.fromkeys(parts, data)})
        except BaseException:
            if data not in self.parts().values():
                self._files().delete(self._path(data), True)
            raise
        return number

    def _publish(self, number: int, live: dict[str, str]) -> None:
        aside, final = self._path(f"commits/_{uuid.uuid4().hex}"), self._path(f"commits/{number:012d}.json")
        out = self._files().create(aside, False)
        out.write(json.dumps(live).encode())
        out.close()
        # Without options a rename refuses to replace a file, which decides between two writers.
        options = self.spark.sparkContext._gateway.new_array(getattr(self._fs, "Options$Rename"), 0)
        try:
            self._fs.FileContext.getFileContext(final.toUri(), self._conf).rename(aside, final, options)
        except BaseException:
            self._files().delete(aside, False)
            raise
