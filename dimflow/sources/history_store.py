"""A history dimension stored in key buckets, of which a merge rewrites only those it touches.

Merges only ever change current rows (closes and overwrites match current rows; inserts are
current), so closed history never changes once written. Rows lie under
``root/rows/batch=<n>/live=<0 or 1>/bucket=<b>``, where ``n`` is the version that wrote them (-1: the
starting dimension) and ``b`` depends on the key. Version ``n`` writes, in one pass, the current rows of
the buckets that its loads touch and the rows that it closes.

``root/manifest/batch=<n>`` names, for every bucket, the version that holds its current rows. It is written
last, so a version exists once it is complete; a retried version replaces its own folder. All
filters are on folders: reading a version opens no file of another one. One writer per store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.operators.scd import (
    DEFAULT_BROADCAST_BYTES,
    LoadProfile,
    ScdSpec,
    profile_loads,
    rewrite_dimension,
    unseen_versions,
)
from dimflow.sources.snapshots import snapshot_batches

#: Key buckets of a store. With more of them a small load rewrites less, but there are more files.
BUCKETS = 16


class HistoryStore:
    def __init__(self, spark: SparkSession, root: str, spec: ScdSpec, schema: T.StructType, buckets: int = BUCKETS):
        self.spark = spark
        self.spec = spec
        self.schema = schema
        self.buckets = buckets
        self.rows_root = f"{root.rstrip('/')}/rows"
        self.manifest_root = f"{root.rstrip('/')}/manifest"

    def versions(self) -> list[int]:
        return snapshot_batches(self.spark, self.manifest_root)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.spec.key), F.lit(self.buckets)).cast("int")

    def _rows(self) -> DataFrame:
        folders = [T.StructField(c, T.IntegerType()) for c in ("batch", "live", "bucket")]
        return self.spark.read.schema(T.StructType(self.schema.fields + folders)).parquet(self.rows_root)

    def _places(self, version: int) -> dict[int, int]:
        """The version that holds each bucket's current rows."""
        return {r["bucket"]: r["place"] for r in self.spark.read.parquet(f"{self.manifest_root}/batch={version}").collect()}

    @staticmethod
    def _current(places: dict[int, int]) -> str:
        """The condition for the folders of the current rows."""
        held: dict[int, list[int]] = {}
        for bucket, batch in sorted(places.items()):
            held.setdefault(batch, []).append(bucket)
        return "live = 1 AND (" + " OR ".join(f"batch = {b} AND bucket IN ({', '.join(map(str, of))})" for b, of in held.items()) + ")"

    def _condition(self, version: int) -> str:
        return f"live = 0 AND batch <= {int(version)} OR {self._current(self._places(version))}"

    def read(self, version: int | None = None) -> DataFrame:
        """The dimension as of ``version`` (default: the latest written)."""
        return self._rows().where(self._condition(self.versions()[-1] if version is None else version)).drop("batch", "live", "bucket")

    def _write(self, rows: DataFrame, version: int) -> None:
        # A NULL flag can never be matched, so such rows count as closed (immutable).
        live = F.coalesce(F.col(self.spec.is_current), F.lit(False)).cast("int")
        placed = rows.select(*self.spec.dimension_columns, live.alias("live"), self._bucket().alias("bucket"))
        placed.hint("rebalance", "live", "bucket").write.mode("overwrite").partitionBy("live", "bucket").parquet(f"{self.rows_root}/batch={version}")

    def write_version(
        self,
        version: int,
        loads: DataFrame,
        load_col: str,
        initial: DataFrame | None = None,
        broadcast_limit_bytes: int = DEFAULT_BROADCAST_BYTES,
        profiles: dict | None = None,
    ) -> list:
        """Merge ``loads`` (ascending ``load_col``) into version ``version - 1`` (or into
        ``initial`` for version 0) and write version ``version``. Loads repeating a non-NULL
        key are skipped; their numbers are returned. ``profiles`` (load -> LoadProfile) can
        be passed when the caller has measured the loads already."""
        spec = self.spec
        if version == 0:
            if initial is None:
                raise ValueError("version 0 needs the starting dimension")
            self._write(initial, -1)
            places = dict.fromkeys(range(self.buckets), -1)
        else:
            places = self._places(version - 1)
        if profiles is None:
            profiles = {
                r[load_col]: LoadProfile(int(r["rows"]), int(r["repeated_keys"]), int(r["bytes"] or 0))
                for r in profile_loads(loads, spec.key, by=[load_col]).collect()
            }
        skipped = [seq for seq in sorted(profiles) if profiles[seq].rejected]
        merged = [seq for seq in sorted(profiles) if not profiles[seq].rejected and not profiles[seq].empty]
        if merged:
            accepted = loads.where(F.col(load_col).isin(merged))
            touched = [r[0] for r in accepted.select(self._bucket()).distinct().collect()]
            held = self._rows().where(F.col("bucket").isin(touched))
            columns = spec.dimension_columns
            closed = [held.where(f"live = 0 AND batch < {int(version)}").select(*columns)]
            current = held.where(self._current(places)).select(*columns)
            for seq in merged:
                stage = loads.where(F.col(load_col) == F.lit(seq)).select(*spec.columns)
                bcast = profiles[seq].bytes <= broadcast_limit_bytes
                everything = reduce(DataFrame.unionByName, closed, current)
                piece = rewrite_dimension(current, stage, spec, broadcast=bcast).unionByName(unseen_versions(stage, everything, spec, broadcast=bcast))
                if seq != merged[-1]:
                    piece = piece.checkpoint(eager=True)
                    current, done = piece.where(F.col(spec.is_current)), piece.where(~F.col(spec.is_current))
                    closed.append(done)
            self._write(reduce(DataFrame.unionByName, closed[1:], piece), version)
            places |= dict.fromkeys(touched, version)
        manifest = self.spark.createDataFrame(list(places.items()), "bucket int, place int")
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{self.manifest_root}/batch={version}")
        return skipped

    def publish(self, view: str, version: int) -> None:
        """Point the catalog view ``view`` at version ``version``."""
        kinds = {f.name: f.dataType.simpleString() for f in self.schema.fields}
        if self.read(version).isEmpty():
            # Without any file there is no schema to infer.
            rows = f"SELECT {', '.join(f'CAST(NULL AS {t}) AS `{c}`' for c, t in kinds.items())} WHERE false"
        else:
            rows = f"SELECT {', '.join(f'`{c}`' for c in kinds)} FROM parquet.`{self.rows_root}` WHERE {self._condition(version)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {rows}")
