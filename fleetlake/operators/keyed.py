"""Keyed tables on plain Parquet files: upserts, lookups, updates and history.

A keyed table stores rows under a string row key and a declared column
layout (family and stored name per column).  Writes never touch earlier
files: each write adds one folder ``<path>/batch_id=<n>``.  A read groups the
batches by key and takes, for every column, the non-NULL value of the newest
batch (sparse cells: a later NULL leaves the stored value in place).  That
costs one shuffle by key with map-side partial aggregation; a table holding a
single batch (a fresh load or a compacted table) is read without it.

A batch is stored in key order: each file is one region of keys, sorted, and no
two files overlap.  The least and greatest key of every file are kept beside the
batch, so a lookup opens only the files that can hold its keys.

Limits: one writer at a time; a batch is not atomic for concurrent readers;
a lookup is a Spark job, not a millisecond read; reads slow down as batches
accumulate, which ``compact`` and ``keep_from`` undo.
"""

from __future__ import annotations

import itertools
import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.columns import KEY_SEPARATOR
from fleetlake.session import scratch_path
from fleetlake.sources import fs

BATCH = "batch_id"
QUARANTINE = "_quarantine"
REGIONS = "_regions"
BASE = "_base"
_REGION_SCHEMA = f"file string, first_key string, last_key string, n_rows bigint, {BATCH} int"
_BATCH_DIR = re.compile(r"^batch_id=(\d+)$")
#: Rows of one key in a batch beyond which they are reduced before they are brought together.
CROWDED = 1000


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    family: str
    qualifier: str
    type: str

    @property
    def stored(self) -> str:
        return f"{self.family}__{self.qualifier}"


@dataclass(frozen=True)
class TableMapping:
    """Which column is the row key, and each other column's family, stored name and type."""

    key: str
    columns: tuple[ColumnSpec, ...]
    namespace: str = "default"
    table: str = ""

    def __post_init__(self):
        seen: dict[str, str] = {}
        for c in self.columns:
            if c.stored in seen:
                raise ValueError(f"columns {seen[c.stored]} and {c.name} share stored name {c.stored}")
            seen[c.stored] = c.name

    @classmethod
    def from_json(cls, text: str) -> "TableMapping":
        """Parse a catalog in the usual JSON layout: a ``rowkey`` and a ``columns``
        object whose key column has family ``rowkey``."""
        doc = json.loads(text)
        table = doc.get("table", {})
        key = None
        cols = []
        for name, spec in doc["columns"].items():
            if spec.get("cf") == "rowkey":
                key = name
                continue
            cols.append(ColumnSpec(name, spec["cf"], spec.get("col", name), spec.get("type", "string")))
        if key is None:
            raise ValueError("mapping declares no row key column")
        return cls(key, tuple(cols), table.get("namespace", "default"), table.get("name", ""))

    def to_json(self) -> str:
        cols = {self.key: {"cf": "rowkey", "col": "key", "type": "string"}}
        for c in self.columns:
            cols[c.name] = {"cf": c.family, "col": c.qualifier, "type": c.type}
        return json.dumps({"table": {"namespace": self.namespace, "name": self.table},
                           "rowkey": "key", "columns": cols})

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def stored_schema(self) -> T.StructType:
        fields = [T.StructField(self.key, T.StringType())]
        fields += [T.StructField(c.stored, _ddl_type(c.type)) for c in self.columns]
        return T.StructType(fields)

    def logical_schema(self) -> T.StructType:
        fields = [T.StructField(self.key, T.StringType())]
        fields += [T.StructField(c.name, f.dataType) for c, f in zip(self.columns, self.stored_schema().fields[1:])]
        return T.StructType(fields)

    def to_stored(self, df: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
        """Project a frame onto the stored layout; types are cast (a malformed cast raises).
        ``extra`` columns are carried along after the mapped ones."""
        lower = {c.lower(): c for c in df.columns}
        missing = [n for n in [self.key, *self.names] if n.lower() not in lower]
        if missing:
            raise ValueError(f"frame lacks mapped columns {missing}")
        return df.select(F.col(f"`{lower[self.key.lower()]}`").cast("string").alias(self.key),
                         *[F.col(f"`{lower[c.name.lower()]}`").cast(c.type).alias(c.stored) for c in self.columns],
                         *extra)

    def from_stored(self, df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
        return df.select(self.key, *[F.col(c.stored).alias(c.name) for c in self.columns], *extra)


_SIMPLE_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "long": T.LongType(),
                 "int": T.IntegerType(), "integer": T.IntegerType(), "double": T.DoubleType(),
                 "float": T.FloatType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType(),
                 "date": T.DateType(), "binary": T.BinaryType(), "smallint": T.ShortType()}


def _ddl_type(name: str) -> T.DataType:
    try:
        return _SIMPLE_TYPES[name.lower()]
    except KeyError:
        raise ValueError(f"unsupported stored type {name}") from None


def _column(name: str, type_: str, family: str = "cf1") -> ColumnSpec:
    return ColumnSpec(name, family, name, type_)


# Stored layout of driving events: the row key plus the ten event fields in family cf1.
EVENT_MAPPING = TableMapping(
    key="rowkeyid",
    columns=(
        _column("eventId", "bigint"),
        _column("driverId", "bigint"),
        _column("driverName", "string"),
        _column("eventTime", "string"),
        _column("eventType", "string"),
        _column("latitudeColumn", "double"),
        _column("longitudeColumn", "double"),
        _column("routeId", "bigint"),
        _column("routeName", "string"),
        _column("truckId", "bigint"),
    ),
    table="dangerous_driver",
)

EVENT_KEY_PARTS = ("driverId", "truckId", "eventId", "eventTime")


class KeyedTable:
    """A keyed table at ``path`` with a declared mapping.

    ``key_parts`` names the columns the row key is built from, in order;
    they cannot be assigned by ``update``.  With ``sequence`` columns a batch
    may hold several rows per key, and every read orders cells by that
    sequence (then by batch) instead of by batch alone; the sequence is stored
    with the rows.  Such batches come from a stream, many and small, and keep
    no key ranges.
    """

    def __init__(self, spark: SparkSession, path: str, mapping: TableMapping = EVENT_MAPPING,
                 key_parts: Sequence[str] = EVENT_KEY_PARTS, sep: str = KEY_SEPARATOR,
                 sequence: Sequence[tuple[str, str]] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.mapping = mapping
        self.key_parts = tuple(key_parts)
        self.sep = sep
        self.sequence = tuple(sequence)
        self._written: set[str] = set()

    # -- layout ---------------------------------------------------------------

    def create(self) -> "KeyedTable":
        """Create the table if absent; an existing table and its batches are kept."""
        if not fs.exists(self.spark, self.path):
            fs.mkdirs(self.spark, self.path)
        return self

    def _finished(self, parent: str) -> dict[int, str]:
        """The folder that holds each finished batch (whose write committed) under ``parent``."""
        markers = fs.glob(self.spark, f"{parent}/{BATCH}=*/_SUCCESS")
        folders = [marker.rsplit("/", 1)[0] for marker in markers]
        return {int(m.group(1)): f for f in folders if (m := _BATCH_DIR.match(f.rsplit("/", 1)[1]))}

    def _folders(self) -> dict[int, str]:
        """The folder of each batch that reads use: the earliest state kept, and the batches after it."""
        folders = self._finished(self.path)
        bases = self._finished(f"{self.path}/{BASE}/*")
        if not bases:
            return dict(sorted(folders.items()))
        base = max(bases)
        return {base: bases[base], **{n: f for n, f in sorted(folders.items()) if n > base}}

    def batches(self) -> list[int]:
        """Numbers of the batches that can be read, in order."""
        return list(self._folders())

    def batch_path(self, batch: int) -> str:
        return f"{self.path}/{BATCH}={batch}"

    def quarantine_path(self, batch: int) -> str:
        return f"{self.path}/{QUARANTINE}/{BATCH}={batch}"

    def _stored_schema(self) -> T.StructType:
        schema = self.mapping.stored_schema()
        for name, type_ in self.sequence:
            schema = schema.add(name, _ddl_type(type_))
        return schema

    # -- writes ---------------------------------------------------------------

    def _write_stored(self, stored: DataFrame, path: str, mode: str = "errorifexists", placed: bool = False) -> None:
        """Write one batch folder in key order, one file for each region of keys.
        Rows that are ``placed`` are already divided by ranges of keys.

        Rows with a sequence are only sorted within their files.  Stream
        micro-batches use ``mode="append"``: a re-run of the same micro-batch
        adds identical rows, which reads resolve to the same cells.
        """
        key = self.mapping.key
        self._written.add(fs.qualified(self.spark, path))
        if self.sequence:
            stored.sortWithinPartitions(key).write.mode(mode).parquet(path)
            return
        if not placed:
            stored = stored.repartitionByRange(key)
        stored.sortWithinPartitions(key).write.mode(mode).parquet(path, compression="zstd")
        parent, folder = path.rsplit("/", 1)
        (self.spark.read.schema(stored.schema).parquet(path)
         .groupBy(F.col("_metadata.file_name").alias("file"))
         .agg(F.min(key).alias("first_key"), F.max(key).alias("last_key"), F.count(F.lit(1)).alias("n_rows"))
         .coalesce(1).write.parquet(f"{parent}/{REGIONS}/{folder}"))

    def regions(self, batch: int | None = None) -> DataFrame:
        """The regions of a batch (the last one by default) in key order: region, numbered
        from 0, first_key, last_key and n_rows."""
        folders = self._folders()
        parent, folder = folders[max(folders) if batch is None else batch].rsplit("/", 1)
        stored = self.spark.read.schema(_REGION_SCHEMA).parquet(f"{parent}/{REGIONS}/{folder}")
        # One row per file.
        number = F.row_number().over(Window.orderBy("first_key")) - 1
        return stored.select(number.cast("int").alias("region"), "first_key", "last_key", "n_rows")

    def next_batch(self) -> int:
        """One more than the highest batch folder, finished or not, so a write
        never reuses the folder of an earlier failed attempt."""
        numbers = [int(m.group(1)) for e in fs.list_dir(self.spark, self.path)
                   if (m := _BATCH_DIR.match(e.name))]
        return max([0, *numbers, *self._finished(f"{self.path}/{BASE}/*")]) + 1

    def write_batch(self, df: DataFrame, order_by: Sequence[Column] | None = None,
                    batch: int | None = None, quarantine: bool = True, mode: str = "errorifexists") -> int:
        """Write a frame (logical column names, with the key column) as the next batch.

        Rows with a NULL key go to the quarantine.  Exact copies count once.  A
        key whose rows disagree is quarantined and left unchanged by this batch,
        unless ``order_by`` is given, in which case the last row in that order
        wins.  For tables with a ``sequence``, all rows are kept and reads
        resolve them.  Returns the batch number.
        """
        self.create()
        key = self.mapping.key
        if key.lower() not in [c.lower() for c in df.columns]:
            raise ValueError(f"frame has no key column {key}")
        batch = batch if batch is not None else self.next_batch()
        extra = [F.col(f"`{n}`").cast(t).alias(n) for n, t in self.sequence]
        if order_by is not None:
            df = df.withColumn("__order", F.struct(*order_by))
            extra.append(F.col("__order"))
        stored = self.mapping.to_stored(df, extra)
        values = [c.stored for c in self.mapping.columns]
        valid = stored.where(F.col(key).isNotNull())
        null_keys = stored.where(F.col(key).isNull()).withColumn("reason", F.lit("null_key"))
        if self.sequence:
            self._write_stored(valid, self.batch_path(batch), mode)
            if quarantine:
                self._write_quarantine(null_keys, batch)
            return batch
        if order_by is not None:
            winners = (valid.groupBy(key)
                       .agg(F.max_by(F.struct(*values), F.col("__order")).alias("__row"))
                       .select(key, "__row.*"))
            self._write_stored(winners, self.batch_path(batch))
            if quarantine:
                self._write_quarantine(null_keys.drop("__order"), batch)
            return batch
        # The rows come from their source once.  Hashes of their keys tell which keys repeat or are
        # missing, and whole rows are shuffled once, into the key ranges they are stored in.
        scratch = scratch_path(self.spark, "incoming")

        def staged(rows: DataFrame, name: str) -> DataFrame:
            rows.write.parquet(f"{scratch}/{name}")
            return self.spark.read.schema(rows.schema).parquet(f"{scratch}/{name}")

        hashed = staged(stored.withColumn("__hash", F.xxhash64(key)), "rows")
        # Read back from files, so that Spark knows how few they are and sends them to the rows.
        doubtful = staged(hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__rows"), F.count(key).alias("__keys"))
                          .where((F.col("__rows") > 1) | (F.col("__keys") == 0)), "doubtful-keys")
        # Equal least and greatest rows mean all copies agree.
        row = F.struct(*values)
        extremes = lambda rows: rows.groupBy(key).agg(F.min(row).alias("__lo"), F.max(row).alias("__hi"))
        agreed = F.col("__lo").eqNullSafe(F.col("__hi"))
        valid = hashed.where(F.col(key).isNotNull())
        rows = valid.drop("__hash")
        if (doubtful.agg(F.max("__keys")).first()[0] or 0) > CROWDED:
            crowded = doubtful.where(F.col("__keys") > CROWDED)
            few = extremes(valid.join(crowded, "__hash", "left_semi")).select(key, F.explode(F.array("__lo", "__hi")).alias("__row"))
            rows = valid.join(crowded, "__hash", "left_anti").drop("__hash").unionByName(few.select(key, "__row.*"))
        versions = extremes(rows.repartitionByRange(key))
        self._write_stored(versions.where(agreed).select(key, "__lo.*"), self.batch_path(batch), placed=True)
        if quarantine:
            held = staged(hashed.join(doubtful, "__hash", "left_semi").drop("__hash"), "doubtful-rows")
            disputed = held.join(extremes(held).where(~agreed & F.col(key).isNotNull()).select(key), key, "left_semi")
            self._write_quarantine(held.where(F.col(key).isNull()).withColumn("reason", F.lit("null_key"))
                                   .unionByName(disputed.withColumn("reason", F.lit("conflicting_rows"))), batch)
        fs.delete_own(self.spark, scratch)
        return batch

    def write_state(self, df: DataFrame) -> int:
        """Write rows of the current state, changed but still one per key, as the next batch."""
        batch = self.next_batch()
        self._write_stored(self.mapping.to_stored(df), self.batch_path(batch))
        return batch

    def _write_quarantine(self, rows: DataFrame, batch: int) -> None:
        rows.write.mode("append").parquet(self.quarantine_path(batch))

    def quarantined(self, batch: int | None = None) -> DataFrame:
        """Rows rejected by writes (all batches, or one), in the stored layout plus ``reason``."""
        base = f"{self.path}/{QUARANTINE}"
        schema = self._stored_schema().add("reason", "string")
        if batch is not None:
            if not fs.exists(self.spark, self.quarantine_path(batch)):
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(self.quarantine_path(batch))
        if not fs.exists(self.spark, base):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema.add(BATCH, T.IntegerType())).parquet(base)

    # -- reads ----------------------------------------------------------------

    def _files(self, folders: Sequence[str], keys: tuple[str, str]) -> list[str]:
        """The files of batch ``folders`` that can hold ``keys``; a folder without
        stored key ranges is given whole."""
        parent = folders[0].rsplit("/", 1)[0]
        names = {f: f.rsplit("/", 1)[1] for f in folders}
        ranged = {int(name.split("=")[1]): f for f, name in names.items()
                  if fs.exists(self.spark, f"{parent}/{REGIONS}/{name}/_SUCCESS")}
        whole = [f for f in folders if f not in ranged.values()]
        if not ranged:
            return whole
        regions = (self.spark.read.schema(_REGION_SCHEMA).option("basePath", f"{parent}/{REGIONS}")
                   .parquet(*[f"{parent}/{REGIONS}/{names[f]}" for f in ranged.values()]))
        met = regions.where((F.col("last_key") >= keys[0]) & (F.col("first_key") < keys[1])).select(BATCH, "file").collect()
        return whole + [f"{ranged[r[BATCH]]}/{r.file}" for r in met]

    def _read_folders(self, folders: Sequence[str], keys: tuple[str, str] | None = None) -> DataFrame:
        """Rows of batch folders with their batch number, optionally only those with
        ``keys`` (from the first key given to before the second)."""
        schema = self._stored_schema().add(BATCH, T.IntegerType())
        sequence = [n for n, _ in self.sequence]
        rows = None
        for parent in dict.fromkeys(f.rsplit("/", 1)[0] for f in folders):
            inside = [f for f in folders if f.rsplit("/", 1)[0] == parent]
            files = inside if keys is None else self._files(inside, keys)
            if files:
                # Declaring the folder column keeps it even for a batch with no rows.
                part = self.spark.read.schema(schema).option("basePath", parent).parquet(*files)
                rows = part if rows is None else rows.unionByName(part)
        if rows is None:
            rows = self.spark.createDataFrame([], schema)
        if keys is not None:
            key = F.col(self.mapping.key)
            rows = rows.where((key >= keys[0]) & (key < keys[1]))
        return self.mapping.from_stored(rows, [BATCH, *sequence])

    def _merge(self, rows: DataFrame, *placed_by: str) -> DataFrame:
        """One row per key, with the newest value of every column.  Rows may be placed by
        other columns, which follow from the key."""
        order = F.struct(*[F.col(n) for n, _ in self.sequence], F.col(BATCH)) if self.sequence else F.col(BATCH)
        return rows.groupBy(*placed_by, self.mapping.key).agg(
            *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in self.mapping.names]).drop(*placed_by)

    def _in_regions(self, regions: int) -> DataFrame:
        """The current state, one partition for each of ``regions`` ranges with similar numbers of keys.

        The ranges come from keys drawn by their hash, about a thousand for each, so that a
        key counts once however many batches hold it.
        """
        rows, key = self.versions(), F.col(self.mapping.key)
        every = max(1, rows.count() // (1000 * regions))
        drawn = rows.where(F.pmod(F.xxhash64(key), F.lit(every)) == 0).select(key).distinct().collect()
        keys = sorted((row[0] for row in drawn), key=str.encode)
        firsts = F.array(*[F.lit(k) for k in dict.fromkeys(keys[len(keys) * n // regions] for n in range(1, regions) if keys)]).cast("array<string>")
        region = F.size(F.filter(firsts, lambda first: first <= key))
        return self._merge(rows.withColumn("__region", region).repartitionById(regions, F.col("__region")), "__region")

    def _through(self, as_of: int | None) -> list[str]:
        """Folders of the batches up to ``as_of``."""
        folders = self._folders()
        if as_of is not None and folders and as_of < min(folders) and f"/{BASE}/" in folders[min(folders)]:
            raise ValueError(f"batch {as_of} is older than the earliest state kept, that after batch {min(folders)}")
        return [f for n, f in folders.items() if as_of is None or n <= as_of]

    def versions(self) -> DataFrame:
        """Every stored row of every batch, unmerged, with its batch number."""
        return self._read_folders(self._through(None))

    def state_of(self, keys: DataFrame) -> DataFrame:
        """The current state of the keys listed in a frame; only these are merged."""
        return self._merge(self.versions().join(keys.select(self.mapping.key).distinct(), self.mapping.key, "left_semi"))

    def scan(self, as_of: int | None = None, keys: tuple[str, str] | None = None) -> DataFrame:
        """The current state (or the state after batch ``as_of``), one row per key.

        ``keys`` limits the read to keys from the first one given to before the
        second (``key_range`` makes such pairs) and to the files that can hold them.

        Several batches are brought together by ranges of keys.  Stored rows are in key
        order, so neighbours travel together and take far less room than scattered ones.
        """
        folders = self._through(as_of)
        rows = self._read_folders(folders, keys)
        if self.sequence or (keys is not None and len(folders) > 1):
            return self._merge(rows)
        if len(folders) <= 1:
            return rows.select(self.mapping.key, *self.mapping.names)
        return self._merge(rows.repartitionByRange(self.mapping.key))

    def _write_whole_state(self, target: "KeyedTable", path: str, as_of: int | None = None) -> None:
        """Write the current state (or that after batch ``as_of``) as one batch of ``target``.
        Rows are shuffled once, into the key ranges they are stored in, and merged there."""
        placed = len(self._through(as_of)) > 1 and not self.sequence
        target._write_stored(self.mapping.to_stored(self.scan(as_of)), path, placed=placed)

    def key_range(self, *leading: object) -> tuple[str, str]:
        """The range of keys that begin with the given parts, or of the one key with all parts."""
        text = self.sep.join(str(part) for part in leading)
        if len(leading) == len(self.key_parts):
            return text, text + "\0"
        prefix = text + self.sep
        return prefix, prefix[:-1] + chr(ord(prefix[-1]) + 1)

    def lookup(self, **parts) -> DataFrame:
        """Rows whose key parts equal all the values given.

        With every part, the key is compared whole, so driver 1 never matches
        drivers 10 to 19.  With fewer, the leading given parts form a prefix
        ending in the separator, and any later given parts compare as columns.
        """
        unknown = set(parts) - set(self.key_parts)
        if unknown:
            raise ValueError(f"not key parts: {sorted(unknown)}")
        given = {p: v for p, v in parts.items() if v is not None}
        leading = list(itertools.takewhile(lambda p: p in given, self.key_parts))
        found = self.scan(keys=self.key_range(*[given[p] for p in leading]) if leading else None)
        for p in self.key_parts[len(leading):]:
            if p in given:
                found = found.where(F.col(p) == F.lit(given[p]))
        return found

    # -- changes --------------------------------------------------------------

    def update(self, where: Column, assignments: Mapping[str, Column], keys: tuple[str, str] | None = None) -> int:
        """Read, modify, write: rows of the current state matching ``where`` get the
        assigned columns and are written back as the next batch.  Returns its number.

        ``keys`` limits the read, as in ``scan``.
        """
        forbidden = {self.mapping.key.lower(), *[p.lower() for p in self.key_parts]}
        bad = [c for c in assignments if c.lower() in forbidden]
        if bad:
            raise ValueError(f"cannot assign key columns {bad}")
        return self.write_state(self.scan(keys=keys).where(where).withColumns(dict(assignments)))

    def diff(self, old_batch: int, new_batch: int) -> DataFrame:
        """Cells whose value after ``new_batch`` differs from their value after ``old_batch``.

        One aggregate over the batches up to ``new_batch`` yields both states;
        columns are then unpivoted into (column, old_value, new_value, change)
        rows.  A key absent after ``old_batch`` lists each non-NULL cell as
        ``added``; otherwise changed cells are ``updated``.
        """
        rows = self._read_folders(self._through(new_batch))
        key = self.mapping.key
        names = self.mapping.names
        aggs = [F.min(BATCH).alias("__first")]
        for c in names:
            present = F.col(c).isNotNull()
            aggs.append(F.max_by(F.col(c), F.when(present & (F.col(BATCH) <= old_batch), F.col(BATCH))).alias(f"o__{c}"))
            aggs.append(F.max_by(F.col(c), F.when(present, F.col(BATCH))).alias(f"n__{c}"))
        states = rows.groupBy(key).agg(*aggs)
        existed = F.col("__first") <= old_batch
        cells = F.array(*[
            F.struct(F.lit(c).alias("column"),
                     F.when(existed, F.col(f"o__{c}").cast("string")).alias("old_value"),
                     F.col(f"n__{c}").cast("string").alias("new_value"),
                     F.when(existed, F.lit("updated")).otherwise(F.lit("added")).alias("change"),
                     F.when(existed, ~F.col(f"o__{c}").eqNullSafe(F.col(f"n__{c}")))
                      .otherwise(F.col(f"n__{c}").isNotNull()).alias("__keep"))
            for c in names])
        return (states.select(key, F.explode(cells).alias("__cell"))
                .where(F.col("__cell.__keep"))
                .select(key, "__cell.column", "__cell.old_value", "__cell.new_value", "__cell.change"))

    def keep_from(self, batch: int) -> list[str]:
        """Keep the state after ``batch`` and the batches since, and drop what came before.

        The state is written first, in full; from then on reads start at it, and
        reads as of an older batch fail.  Then the files of the batches it replaces
        are removed, if this table object wrote them.  Returns the folders that
        others wrote and that nothing reads any more, for their owner to remove.
        Keeping from the same batch again changes nothing.  Quarantined rows stay.
        """
        folders = self._folders()
        if batch not in folders:
            raise ValueError(f"no batch {batch} among {list(folders)}")
        if f"/{BASE}/" not in folders[batch]:
            self._write_whole_state(self, f"{self.path}/{BASE}/{uuid.uuid4().hex}/{BATCH}={batch}", as_of=batch)
        used = set(self._folders().values())
        stored = [*self._finished(self.path).items(), *self._finished(f"{self.path}/{BASE}/*").items()]
        left = []
        for folder in [f for n, f in stored if n <= batch and f not in used]:
            if folder not in self._written:
                left.append(folder)
                continue
            parent, name = folder.rsplit("/", 1)
            for path in (folder, f"{parent}/{REGIONS}/{name}"):
                fs.delete_own(self.spark, path)
        return left

    def changes(self, batch: int, columns: Sequence[str]) -> DataFrame:
        """The keys that ``batch`` added or wrote to: key, is_new, and each column before it
        (``old_<name>``) and after it (``new_<name>``).  Only these keys are merged."""
        rows = self._read_folders(self._through(batch))
        touched = rows.where(F.col(BATCH) == batch).select(self.mapping.key).distinct()
        earlier = F.col(BATCH) < batch
        newest = lambda c, among: F.max_by(F.col(c), F.when(F.col(c).isNotNull() & among, F.col(BATCH)))
        return (rows.join(touched, self.mapping.key, "left_semi").groupBy(self.mapping.key)
                .agg((F.min(BATCH) == batch).alias("is_new"), *[newest(c, earlier).alias(f"old_{c}") for c in columns],
                     *[newest(c, F.lit(True)).alias(f"new_{c}") for c in columns]))

    def compact(self, new_path: str, regions: int | None = None) -> "KeyedTable":
        """Rewrite the table as the single batch of a new table at ``new_path``, in that
        many ``regions`` of keys (by default as many as Spark's shuffles give).

        A plain table keeps one row per key (its current state).  A table with
        a sequence keeps, per key, only the rows that still supply the newest
        value of some column, with their sequence, so later writes carrying
        older sequence values resolve exactly as they would have before.
        """
        target = KeyedTable(self.spark, new_path, self.mapping, self.key_parts, self.sep, self.sequence)
        target.create()
        if not self.sequence:
            if regions:  # Keys must count once each for regions of similar size.
                target._write_stored(self.mapping.to_stored(self._in_regions(regions)), target.batch_path(1), placed=True)
            else:
                self._write_whole_state(target, target.batch_path(1))
            return target
        rows = self._read_folders(self._through(None))
        key = self.mapping.key
        seq = [n for n, _ in self.sequence]
        stamp = F.struct(*[F.col(n) for n in seq], F.col(BATCH))
        names = self.mapping.names
        newest = rows.groupBy(key).agg(
            *[F.max(F.when(F.col(c).isNotNull(), stamp)).alias(f"__w{i}") for i, c in enumerate(names)])
        supplies = None
        for i, c in enumerate(names):
            hit = F.col(c).isNotNull() & (stamp == F.col(f"__w{i}"))
            supplies = hit if supplies is None else supplies | hit
        kept = rows.join(newest, key).where(supplies).select(key, *names, *seq)
        target._write_stored(self.mapping.to_stored(kept, [F.col(n) for n in seq]), target.batch_path(1))
        return target


def latest_corrections(corrections: DataFrame, match_key) -> DataFrame:
    """Per old route name (as matched), the correction with the latest ``issued_at``,
    ties broken by the greater id."""
    return (corrections.withColumn("__match", match_key(F.col("old_name")))
            .groupBy("__match")
            .agg(F.max_by(F.struct("new_name", "correction_id"),
                          F.struct("issued_at", "correction_id")).alias("__c"))
            .select("__match", F.col("__c.new_name").alias("__new_name"),
                    F.col("__c.correction_id").alias("correction_id")))
