"""Tables in shared storage that change in whole steps and remember what went into them.

Every change writes new Parquet folders and then one small log entry that names all
folders of the table. Readers follow the newest entry, so they see a change whole or not at
all, and a job that stops while writing leaves the table as it was. The entry also lists
the inputs (files, snapshots) applied so far; a job that runs again goes on after the last of them.

A table may be split into buckets by its key, of which a change replaces only those it touches.
Rows that are never changed again can be added beside the buckets instead. One job at a time may
change a table. Folders that no entry names any more stay, for readers that still use them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.session import shared_listing

BUCKET = "_bucket"


@dataclass(frozen=True)
class State:
    """What a log entry says: the columns, the folder of each bucket, folders of added rows, and the inputs applied."""

    version: int = 0
    schema: dict = field(default_factory=dict)
    buckets: dict[str, str] = field(default_factory=dict)
    added: tuple[str, ...] = ()
    applied: tuple[str, ...] = ()


class StoredTable:
    """The table at ``path``; ``key`` and ``buckets`` must stay the same for all its life."""

    def __init__(self, spark: SparkSession, path: str, key: str | None = None, buckets: int = 16):
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), key, buckets

    def _files(self, path: str):
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        place = hadoop.Path(path)
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), place

    def _names(self, folder: str) -> list[str]:
        files, place = self._files(folder)
        return [s.getPath().getName() for s in files.listStatus(place)] if files.exists(place) else []

    def state(self) -> State:
        """The newest log entry; a table never written has version 0."""
        entries = [n for n in self._names(f"{self.path}/log") if n.endswith(".json")]
        if not entries:
            return State()
        files, place = self._files(f"{self.path}/log/{max(entries)}")
        stream = files.open(place)
        text = bytes(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
        stream.close()
        entry = json.loads(text)
        return State(**{**entry, "added": tuple(entry["added"]), "applied": tuple(entry["applied"])})

    def _record(self, state: State) -> None:
        files, entry = self._files(f"{self.path}/log/{state.version:012d}.json")
        _, draft = self._files(f"{self.path}/log/{uuid.uuid4().hex}.draft")
        stream = files.create(draft, False)
        stream.write(json.dumps(asdict(state)).encode())
        stream.close()
        if files.exists(entry) or not files.rename(draft, entry):
            raise RuntimeError(f"{self.path} was changed by another job; version {state.version} exists already")

    def bucket(self) -> Column:
        """The bucket of each row."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def read(self, buckets: Iterable[int] | None = None, added: bool = True) -> DataFrame:
        """The table as of its newest entry, or only some buckets of it, with or without added rows."""
        state = self.state()
        if not state.version:
            raise ValueError(f"{self.path} has never been written")
        wanted = state.buckets if buckets is None else {str(b) for b in buckets} & set(state.buckets)
        folders = [state.buckets[b] for b in sorted(wanted)] + (list(state.added) if added else [])
        schema = StructType.fromJson(state.schema)
        if not folders:
            return self.spark.createDataFrame([], schema)
        with shared_listing(self.spark):
            return self.spark.read.schema(schema).parquet(*[f"{self.path}/data/{f}" for f in folders]).select(*schema.names)

    def replace(self, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Replace the whole table, with a folder for each value of ``by`` if given, and return it as written."""
        state, folder = self.state(), uuid.uuid4().hex
        writer = rows.hint("rebalance", by).write.partitionBy(by) if by else rows.write
        writer.parquet(f"{self.path}/data/{folder}")
        self._record(State(state.version + 1, rows.schema.jsonValue(), added=(folder,)))
        return self.read()

    def change(self, rows: DataFrame, touched: Iterable[int], applied: Iterable[str], added: DataFrame | None = None) -> None:
        """Let ``rows`` take the place of the touched buckets, add other rows, and note the inputs applied, in one step."""
        state, folder = self.state(), uuid.uuid4().hex
        place = f"{self.path}/data/{folder}"
        rows.withColumn(BUCKET, self.bucket()).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{place}/changed")
        written = [n for n in self._names(f"{place}/changed") if n.startswith(f"{BUCKET}=")]
        buckets = {b: f for b, f in state.buckets.items() if int(b) not in set(touched)}
        buckets |= {n.partition("=")[2]: f"{folder}/changed/{n}" for n in written}
        more = ()
        if added is not None:
            added.select(*rows.columns).write.parquet(f"{place}/added")
            more = (f"{folder}/added",)
        self._record(
            replace(
                state,
                version=state.version + 1,
                schema=rows.schema.jsonValue(),
                buckets=buckets,
                added=state.added + more,
                applied=state.applied + tuple(applied),
            )
        )


def published(rows: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Replace the table at ``path`` by ``rows`` in one step, and return what readers find there now."""
    return StoredTable(rows.sparkSession, path).replace(rows, by)
