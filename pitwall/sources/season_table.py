"""Tables stored by season whose seasons are replaced in one step.

Each write goes to a folder of its own under ``runs/``. A small manifest says which
run holds each season now::

    <table>/runs/<run>/Season=2024/part-...
    <table>/_current/000003        {"Season=2023": "<run>", "Season=2024": "<run>"}

Only a complete write gets a new manifest, which is written aside and then renamed to
the next free number. A write that stops halfway therefore changes nothing, a reader
sees all seasons of a write or none, and whoever began to read before keeps reading
the files of that time. Of two writers at once, the second adds its seasons to the
manifest of the first.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitwall.sources.feather import FORMAT as FEATHER
from pitwall.sources.feather import read_feather, write_feather

PARTITION = "Season"


@dataclass
class SeasonTable:
    """One table at ``path``, with the columns of ``schema``, as ``parquet`` or ``feather`` files."""

    spark: SparkSession
    path: str
    schema: T.StructType
    format: str = "parquet"

    def _hadoop(self, *parts: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *parts]))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _names(self, *parts: str) -> list[str]:
        fs, path = self._hadoop(*parts)
        return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def _latest(self) -> tuple[int, dict[str, str]]:
        numbers = [int(n) for n in self._names("_current") if n.isdigit()]
        if not numbers:
            return 0, {}
        fs, path = self._hadoop("_current", f"{max(numbers):06d}")
        stream = fs.open(path)
        try:
            return max(numbers), json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def seasons(self) -> dict[str, str]:
        """The run that holds each season folder now."""
        return self._latest()[1]

    def _switch(self, changes: dict[str, str | None]) -> None:
        """Name the runs of the changed seasons in a new manifest; None drops a season."""
        fs, aside = self._hadoop("_current", f"_{uuid.uuid4().hex}")
        context = self.spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(aside.toUri(), self.spark._jsc.hadoopConfiguration()) \
            if aside.toUri().getScheme() else self.spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.spark._jsc.hadoopConfiguration())
        plain = self.spark._sc._gateway.new_array(self.spark._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        while True:
            number, runs = self._latest()
            stream = fs.create(aside, True)
            stream.write(json.dumps({k: v for k, v in (runs | changes).items() if v}, indent=1).encode())
            stream.close()
            target = self._hadoop("_current", f"{number + 1:06d}")[1]
            try:
                context.rename(aside, target, plain)
                return
            except Exception:
                # Another writer took this number: add the changes to its manifest instead.
                if not fs.exists(target):
                    raise

    def _read_run(self, run: str, folders: list[str]) -> DataFrame:
        base = f"{self.path}/runs/{run}"
        if self.format == FEATHER:
            return read_feather(self.spark, base, self.schema, folders)
        return self.spark.read.schema(self.schema).option("basePath", base).parquet(*[f"{base}/{f}" for f in folders]).select(*self.schema.names)

    def _read(self, seasons: dict[str, str]) -> DataFrame:
        out = None
        for run in sorted(set(seasons.values())):
            part = self._read_run(run, sorted(f for f, r in seasons.items() if r == run))
            out = part if out is None else out.unionByName(part)
        return self.spark.createDataFrame([], self.schema) if out is None else out

    def read(self) -> DataFrame:
        """All seasons as of now."""
        return self._read(self.seasons())

    def replace(self, rows: DataFrame, emptied: list[int] = ()) -> DataFrame:
        """Put ``rows`` in place of all that the table holds for their seasons; return them as stored.

        ``emptied`` names seasons that are replaced even if ``rows`` has none of
        theirs. ``rows`` may be read from this table.
        """
        run = uuid.uuid4().hex[:12]
        target = f"{self.path}/runs/{run}"
        if self.format == FEATHER:
            write_feather(rows, target, PARTITION)
        else:
            rows.write.partitionBy(PARTITION).parquet(target)
        written = {f: run for f in self._names("runs", run) if f.startswith(f"{PARTITION}=")}
        self._switch({f"{PARTITION}={s}": None for s in emptied} | written)
        return self._read(written)

    def unused_runs(self) -> list[str]:
        """Folders that no season needs now: replaced or unfinished writes, to be removed once nobody reads them."""
        used = set(self.seasons().values())
        return [f"{self.path}/runs/{run}" for run in self._names("runs") if run not in used]
