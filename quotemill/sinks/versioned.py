"""Versioned tables in which every write creates a new numbered directory.

A version is committed by writing its manifest last; the manifest lists every directory that makes
up the table. As a result, readers never see a partial write, a job can read the table it is
updating, and a failed write loses no data. The ``_latest`` file points to a recent version, so
finding the current one takes a constant number of filesystem calls. Files are never deleted here;
directories not referenced by the current manifest are left to the storage retention policy.
"""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull
from pyspark.sql.types import StructType

from quotemill import filesystem
from quotemill.operators.joins import skew_join
from quotemill.sources.tables import create_empty_df

_VERSION_PATTERN = re.compile(r"v([0-9]{8})")


def _version_name(number: int) -> str:
    return f"v{number:08d}"


@dataclass(frozen=True)
class _VersionStore:
    """Version directories and manifests under ``path``. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def current_folder(self) -> str | None:
        """Return the directory of the latest committed version, if any."""
        version = self._manifest().get("version")
        return version and f"{self.path}/{version}"

    def has_version(self, label: str) -> bool:
        """Return whether the latest committed version has this label."""
        return self._manifest().get("label") == label

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` to the next version directory without committing it; return its name."""
        version = self._next_name()
        writer = df.write.format(self.file_format).options(**self.options)
        writer.save(f"{self.path}/{version}", partitionBy=list(partition_by))
        return version

    def _commit(self, version: str, **metadata: object) -> None:
        manifest = json.dumps({"version": version, **metadata})
        filesystem.write_text(
            self.spark, f"{self.path}/{version}/_manifest.json", manifest
        )
        filesystem.write_text(self.spark, f"{self.path}/_latest", version)

    def _manifest(self) -> dict:
        """Return the latest valid manifest, or an empty dict if there is none."""
        for number in range(self._last_number(), 0, -1):
            manifest_path = f"{self.path}/{_version_name(number)}/_manifest.json"
            try:
                return json.loads(filesystem.read_text(self.spark, manifest_path))
            except json.JSONDecodeError:
                continue
        return {}

    def _next_name(self) -> str:
        return _version_name(self._last_number() + 1)

    def _last_number(self) -> int:
        """Return the highest version number, committed or not.

        Falls back to a directory listing only if the ``_latest`` pointer is missing or invalid.
        """
        names = [filesystem.read_text(self.spark, f"{self.path}/_latest")]
        if not _VERSION_PATTERN.fullmatch(names[0]):
            names = filesystem.children(self.spark, self.path)
        matches = filter(None, map(_VERSION_PATTERN.fullmatch, names))
        number = max((int(match[1]) for match in matches), default=0)
        while filesystem.exists(self.spark, f"{self.path}/{_version_name(number + 1)}"):
            number += 1
        return number

    def _load(
        self, subdirs: Sequence[str], schema: StructType | str | None
    ) -> DataFrame:
        if subdirs:
            paths = [f"{self.path}/{subdir}" for subdir in subdirs]
            return self.spark.read.load(paths, self.file_format, schema, **self.options)
        if schema is None:
            raise FileNotFoundError(f"no rows have been written to {self.path}")
        return create_empty_df(self.spark, schema)


class VersionedTable(_VersionStore):
    """A table in which each write is a full overwrite."""

    def publish(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df``. ``label`` identifies the input it was derived from."""
        self._commit(self._write(df), label=label)

    def replace(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` and return it as read back from storage."""
        self.publish(df)
        return self.read(df.schema)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current version. Given a schema, a table never written to reads as empty."""
        version = self._manifest().get("version")
        return self._load([version] if version else [], schema)


@dataclass(frozen=True)
class StagedPartitions:
    """Uncommitted partition directories of a :class:`DatePartitionedTable`, keyed by date."""

    folders: Mapping[str, str]


class DatePartitionedTable(_VersionStore):
    """A table in which each write overwrites some date partitions and leaves the rest unchanged."""

    def stage(self, df: DataFrame, time_col: str) -> StagedPartitions:
        """Write ``df`` without committing it, for later calls to :meth:`replace_days`.

        ``df`` is not shuffled, so each of its partitions should span only a few days.
        """
        return StagedPartitions(
            self._day_folders(self._write(_with_run_date(df, time_col), ["run_date"]))
        )

    def replace_days(
        self,
        data: DataFrame | StagedPartitions,
        time_col: str,
        days: Iterable[date],
        label: str = "",
    ) -> None:
        """Overwrite the partitions for ``days``, and any other date in ``time_col``, with ``data``.

        If ``data`` is staged, only the partitions for ``days`` are committed, without a rewrite.
        """
        partition_dirs = dict.fromkeys(map(date.isoformat, days))
        if isinstance(data, StagedPartitions):
            version = self._next_name()
            partition_dirs = {day: data.folders.get(day) for day in partition_dirs}
        else:
            # Without the hint, every task would write a small file to every date partition.
            version = self._write(
                _with_run_date(data, time_col).hint("rebalance", "run_date"),
                ["run_date"],
            )
            partition_dirs |= self._day_folders(version)
        updates = {
            day: {"folder": subdir, "label": label}
            for day, subdir in partition_dirs.items()
        }
        self._commit(
            version, label=label, days=self._manifest().get("days", {}) | updates
        )

    def day_labels(self) -> dict[date, str]:
        """Return the label of the latest write to each date partition."""
        partitions = self._manifest().get("days", {})
        return {
            date.fromisoformat(day): entry["label"] for day, entry in partitions.items()
        }

    def read(
        self, schema: StructType | str | None = None, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Read all date partitions, or only those for ``days``."""
        partitions = self._manifest().get("days", {})
        selected = (
            partitions.keys()
            if days is None
            else partitions.keys() & set(map(date.isoformat, days))
        )
        return self._load(
            sorted(filter(None, (partitions[day]["folder"] for day in selected))),
            schema,
        )

    def _day_folders(self, version: str) -> dict[str, str]:
        children = filesystem.children(self.spark, f"{self.path}/{version}")
        partition_dirs = (child for child in children if child.startswith("run_date="))
        return {
            child.removeprefix("run_date="): f"{version}/{child}"
            for child in partition_dirs
        }


def _with_run_date(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("run_date", df[time_col].cast("date"))


class SourceUpsertTable(_VersionStore):
    """A table in which each write replaces all rows of the sources present in the new data.

    Each write adds a layer and compacts into it the latest layers that are less than twice its
    size. Small writes thus leave most of the table untouched, and the layer count stays logarithmic.
    """

    def replace_sources(self, df: DataFrame, row_count: int) -> None:
        """Upsert ``df`` by source. ``row_count`` is its approximate size, used for compaction."""
        retained = self._manifest().get("layers", [])
        to_compact = []
        while retained and retained[-1]["rows"] < 2 * row_count:
            to_compact.insert(0, retained.pop())
            row_count += to_compact[0]["rows"]
        merged_df = _merge_layers(
            [*(self._read_layer(x["folder"], df.schema) for x in to_compact), df]
        )
        metrics = Observation()
        version = self._write_layer(
            merged_df.observe(metrics, count("*").alias("rows"))
        )
        self._commit(
            version,
            layers=[*retained, {"folder": version, "rows": metrics.get.get("rows", 0)}],
        )

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current rows. Given a schema, a table never written to reads as empty."""
        layers = [
            self._read_layer(x["folder"], schema)
            for x in self._manifest().get("layers", [])
        ]
        return _merge_layers(layers) if layers else self._load([], schema)

    def _write_layer(self, df: DataFrame) -> str:
        return self._write(df)

    def _read_layer(self, version: str, schema: StructType | str | None) -> DataFrame:
        return self._load([version], schema)


def _merge_layers(layers: Sequence[DataFrame]) -> DataFrame:
    """Return each source's rows from the latest layer that contains that source."""
    if len(layers) == 1:
        return layers[0]
    indexed_layers = (
        layer.withColumn("_layer", lit(index)) for index, layer in enumerate(layers)
    )
    union_df = reduce(DataFrame.unionByName, indexed_layers)
    latest_layer_df = (
        union_df.filter("_layer > 0")
        .groupBy("source_id")
        .agg(F.max("_layer").alias("_top"))
    )
    joined_df = skew_join(union_df, latest_layer_df, ["source_id"], "left")
    return joined_df.filter(col("_layer") == zeroifnull("_top")).select(
        layers[-1].columns
    )
