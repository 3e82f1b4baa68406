"""A silver table stored as a sequence of complete loads in plain Parquet.

There is no table format here, so a small folder convention gives atomic, restartable loads
on any Hadoop file system:

* Each load is one Spark write to a new folder ``<table>/load_id=<n>/`` (``n`` above every
  existing load folder, complete or not), in ``errorifexists`` mode. Spark's committer writes
  ``_SUCCESS`` last; a load without it is ignored by readers, so a stopped load leaves the
  previous state visible and a rerun simply takes the next number.
* Type 2 tables are written partitioned by ``active_flag``. A load writes every open version
  and the versions it closed; closed versions of earlier loads are never rewritten. The table
  is the newest load's open partition plus every load's closed partitions.
* Plain tables (Type 1 upserts, full refreshes) are unpartitioned; the table is the newest load.
* ``_schema/`` holds a zero-row Parquet file with the full schema, so that an empty table
  reads back with its columns, and ``_kind`` records which of the two layouts is used.
* A Type 2 load may be a *snapshot*: it holds the whole table, closed versions included.
  Readers then start from the newest committed snapshot, so the number of folders a read lists
  stays bounded however many loads a table has had (:meth:`DimensionStore.write_snapshot`).
* :meth:`DimensionStore.remove_superseded` frees what readers of the current table don't need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.errors import StoreError
from dimkit.functions.validity import FLAG
from dimkit.sources import fs

TYPE2 = "type2"
PLAIN = "plain"
_LOAD = "load_id="

#: Optional column of a Type 2 load's rows: 'close' or 'insert' for the versions the load closed
#: or opened, NULL for versions carried over. It is stored with the load's files but is not part
#: of the table's schema, so table reads skip it and :meth:`DimensionStore.read_changes` returns
#: the load's change feed without recomputing anything.
CHANGE = "_change_type"

# Folders of the loads that this process began to write. No other folder is ever deleted.
_OWN_LOADS: set[str] = set()


class DimensionStore:
    """One stored table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema: T.StructType | None = None  # fixed by the first load, so read once
        # Committed loads, listed once and then kept up to date by this object's own writes
        # (one writer per table), so a long series of loads does not re-check every marker.
        self._committed: list[int] | None = None

    # ----------------------------------------------------------------- metadata
    def _load_ids(self, committed: bool) -> list[int]:
        ids = []
        for name in fs.list_dirs(self.spark, self.path):
            if not name.startswith(_LOAD):
                continue
            n = int(name[len(_LOAD):])
            if not committed or fs.exists(self.spark, f"{self._load_dir(n)}/_SUCCESS"):
                ids.append(n)
        return sorted(ids)

    def _load_dir(self, n: int) -> str:
        return f"{self.path}/{_LOAD}{n}"

    def committed_loads(self) -> list[int]:
        """Numbers of the complete loads, oldest first."""
        if self._committed is None:
            self._committed = self._load_ids(committed=True)
        return list(self._committed)

    def _committed_now(self, n: int) -> int:
        if self._committed is not None:
            self._committed.append(n)
        return n

    def exists(self) -> bool:
        """Whether the table has a complete load. Unreadable metadata raises instead."""
        return bool(self.committed_loads())

    def kind(self) -> str | None:
        text = fs.read_text(self.spark, f"{self.path}/_kind")
        return text.strip() if text else None

    def schema(self) -> T.StructType:
        if self._schema is None:
            if not fs.exists(self.spark, f"{self.path}/_schema"):
                raise StoreError(f"no stored schema at {self.path}")
            self._schema = self.spark.read.parquet(f"{self.path}/_schema").schema
        return self._schema

    # ------------------------------------------------------------------ writing
    def _begin(self, df: DataFrame, kind: str, tag: str | None = None) -> str:
        stored = self.kind()
        if stored is not None and stored != kind:
            raise StoreError(f"{self.path} holds a {stored} table; refusing a {kind} load")
        if stored is None:
            fs.mkdirs(self.spark, self.path)
            # Record the schema once, before the first load; an empty write keeps it.
            schema = T.StructType([f for f in df.schema.fields if f.name != CHANGE])
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{self.path}/_schema")
            self._schema = schema
            fs.write_text(self.spark, f"{self.path}/_kind", kind)
        existing = self._load_ids(committed=False)
        n = (existing[-1] + 1) if existing else 1
        if tag is not None:
            # Written before the data: a tag only counts once its load is committed.
            fs.write_text(self.spark, f"{self.path}/_tags/{n}", tag)
        _OWN_LOADS.add(self._load_dir(n))
        return self._load_dir(n)

    def tags(self) -> dict[str, int]:
        """Tags of the committed loads (see ``tag`` of the write methods), mapped to load numbers."""
        out = {}
        for n in self.committed_loads():
            text = fs.read_text(self.spark, f"{self.path}/_tags/{n}")
            if text:
                out[text] = n
        return out

    def snapshots(self) -> list[int]:
        """Committed loads that hold the whole table."""
        marked = {int(n) for n in fs.list_files(self.spark, f"{self.path}/_snapshots") if n.isdigit()}
        return [n for n in self.committed_loads() if n in marked]

    def write_snapshot(self, table: DataFrame | None = None) -> int:
        """Rewrite the whole table as one load; later reads list only the loads from here on.

        Given ``table``, the stored table becomes that: for corrections that reach closed history."""
        table = self.read() if table is None else table
        target = self._begin(table, TYPE2)
        n = int(target.rsplit("=", 1)[1])
        fs.write_text(self.spark, f"{self.path}/_snapshots/{n}", "")
        table.write.mode("errorifexists").partitionBy(FLAG).parquet(target)
        return self._committed_now(n)

    def write_type2(self, versions: DataFrame, tag: str | None = None) -> int:
        """Store one Type 2 load: all open versions plus the versions this load closed.

        Returns the load number. ``versions`` must not repeat closed rows stored by earlier loads.
        ``tag`` names the load (for example a stream batch and step) so that a rerun can tell it
        was already committed.
        """
        target = self._begin(versions, TYPE2, tag)
        versions.write.mode("errorifexists").partitionBy(FLAG).parquet(target)
        return self._committed_now(int(target.rsplit("=", 1)[1]))

    def write_plain(self, table: DataFrame, tag: str | None = None) -> int:
        """Store a whole table, its schema included, as the newest load (full refresh or Type 1 state)."""
        target = self._begin(table, PLAIN, tag)
        n = int(target.rsplit("=", 1)[1])
        self.spark.createDataFrame([], table.schema).write.parquet(f"{self.path}/_schemas/{n}")
        table.write.mode("errorifexists").parquet(target)
        return self._committed_now(n)

    # ----------------------------------------------------------------- clearing
    def superseded(self) -> list[str]:
        """Folders and files that no reader of the current table needs: rows that a later load holds
        too, and loads that never completed."""
        committed = self._load_ids(committed=True)
        unneeded = [self._load_dir(n) for n in self._load_ids(committed=False) if n not in committed]
        newest_snapshot = max(self.snapshots(), default=0)
        for n in committed[:-1]:
            folder = self._load_dir(n)
            if self.kind() == PLAIN:
                unneeded += [f"{folder}/{f}" for f in fs.list_files(self.spark, folder) if f != "_SUCCESS"]
            else:
                parts = [p for p in fs.list_dirs(self.spark, folder) if p.startswith(f"{FLAG}=")]
                unneeded += [f"{folder}/{p}" for p in parts if n < newest_snapshot or p == f"{FLAG}=1"]
        return unneeded

    def remove_superseded(self) -> list[str]:
        """Delete what :meth:`superseded` names, as far as loads of this process wrote it.

        Returns the rest, which earlier processes wrote: whoever looks after the storage can delete it.
        The current table stays readable throughout, so a removal that stopped is simply run again.
        Markers and tags of complete loads stay, so that no load is applied twice. No other load of this
        table may run meanwhile. Feeds of earlier loads (:meth:`read_changes`) go with their rows.
        """
        left = []
        for path in self.superseded():
            if any(path == own or path.startswith(own + "/") for own in _OWN_LOADS):
                fs.delete(self.spark, path)
            else:
                left.append(path)
        return left

    # ------------------------------------------------------------------ reading
    def stored_rows(self) -> DataFrame:
        """Every row in the table's data files as often as it is stored, superseded copies included."""
        schema = self.schema()
        files = self.spark.read.schema(schema).option("basePath", self.path).parquet(f"{self.path}/{_LOAD}*")
        return files.select(*[files[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

    def read(self) -> DataFrame:
        """The table as of its newest complete load, each version once, with its full schema."""
        loads = self.committed_loads()
        if not loads:
            raise StoreError(f"no complete load at {self.path}")
        if self.kind() == PLAIN:
            schema = self.spark.read.parquet(f"{self.path}/_schemas/{loads[-1]}").schema
            return self.spark.read.schema(schema).parquet(self._load_dir(loads[-1]))
        schema = self.schema()
        snaps = self.snapshots()
        if snaps:
            loads = [n for n in loads if n >= snaps[-1]]
        return self._read_type2(loads, schema)

    def read_open(self) -> DataFrame:
        """Only the open versions of a Type 2 table (its current view)."""
        loads = self.committed_loads()
        if not loads:
            raise StoreError(f"no complete load at {self.path}")
        return self._read_type2(loads[-1:], self.schema(), closed=False)

    def read_changes(self, load: int) -> DataFrame:
        """The versions load ``load`` closed ('close') or opened ('insert'), with ``change_type``.

        Empty when the load was written without a change column.
        """
        schema = self.schema()
        load_dir = self._load_dir(load)
        parts = [p for p in fs.list_dirs(self.spark, load_dir) if p.startswith(f"{FLAG}=")]
        if not parts:
            return self.spark.createDataFrame([], T.StructType([T.StructField("change_type", T.StringType()), *schema.fields]))
        read_schema = T.StructType(
            [f for f in schema.fields if f.name != FLAG] + [T.StructField(CHANGE, T.StringType()), T.StructField(FLAG, T.IntegerType())]
        )
        df = self.spark.read.schema(read_schema).option("basePath", load_dir).parquet(*[f"{load_dir}/{p}" for p in parts])
        return df.where(F.col(CHANGE).isNotNull()).select(
            F.col(CHANGE).alias("change_type"), *[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]
        )

    def _read_type2(self, loads: list[int], schema: T.StructType, closed: bool = True) -> DataFrame:
        paths = []
        for n in loads:
            load_dir = self._load_dir(n)
            for part in fs.list_dirs(self.spark, load_dir):
                if not part.startswith(f"{FLAG}="):
                    continue
                is_open = part == f"{FLAG}=1"
                if (is_open and n == loads[-1]) or (closed and not is_open):
                    paths.append(f"{load_dir}/{part}")
        if not paths:
            return self.spark.createDataFrame([], schema)
        # Both load_id and active_flag are folder names; read them as partition columns.
        read_schema = T.StructType(
            [f for f in schema.fields if f.name != FLAG]
            + [T.StructField("load_id", T.IntegerType()), T.StructField(FLAG, T.IntegerType())]
        )
        df = self.spark.read.schema(read_schema).option("basePath", self.path).parquet(*paths)
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
