"""Versioned Parquet tables that support atomic updates with concurrent readers."""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from ridelake.relational import cached
from ridelake.sources import storage
from ridelake.sources.lake import read_parquet, write_table, write_without_shuffle

_WHOLE_TABLE = "all"


class VersionedTable:
    """A table of named partitions (``parts``), each stored as an immutable Parquet directory.

    An update writes new directories for the affected partitions and then commits a manifest that
    references them. Readers therefore always see a consistent snapshot, and an interrupted write
    leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._manifest = storage.Manifest(spark, f"{path}/_manifest")
        initial_state = {"parts": {}, "loads": [], "notes": {}, "schema": None}
        self._state = initial_state | self._manifest.read()

    @property
    def parts(self) -> list[str]:
        """The names of the current partitions."""
        return list(self._state["parts"])

    @property
    def loads(self) -> list[str]:
        """The IDs of the loads merged so far, oldest first."""
        return list(self._state["loads"])

    @property
    def notes(self) -> dict:
        """Writer metadata committed with the partitions, such as processing progress."""
        return dict(self._state["notes"])

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions, ignoring any that do not exist."""
        if self._state["schema"] is None:
            raise FileNotFoundError(f"no table has been written at {self._path}")
        part_dirs = self._state["parts"]
        selected_parts = (
            part_dirs
            if parts is None
            else [name for name in parts if name in part_dirs]
        )
        paths = [f"{self._path}/{part_dirs[name]}" for name in selected_parts]
        return read_parquet(
            self._spark, paths, StructType.fromJson(self._state["schema"])
        )

    def create(self, schema: StructType) -> "VersionedTable":
        """Create an empty table if it does not exist."""
        if self._state["schema"] is None:
            self._publish(schema, {})
        return self

    def put(
        self,
        part: str,
        df: DataFrame,
        instead_of: Collection[str] = (),
        load: str | None = None,
    ) -> None:
        """Atomically add or overwrite a partition, drop those in ``instead_of``, and record a load."""
        loads = [] if load is None else [load]
        self._publish(df.schema, {part: self._written(df)}, instead_of, loads)

    def put_all(
        self,
        parts: Mapping[str, DataFrame] | DataFrame,
        instead_of: Collection[str],
        notes: dict,
    ) -> None:
        """Like ``put``, but write several partitions with the same schema and update ``notes``.

        A single DataFrame is partitioned by its ``part`` column and written in one pass.
        """
        if isinstance(parts, DataFrame):
            new_parts = self._written_by_part(parts)
            self._publish(parts.drop("part").schema, new_parts, instead_of, notes=notes)
            return
        new_parts = {part: self._written(df) for part, df in parts.items()}
        self._publish(
            next(iter(parts.values())).schema, new_parts, instead_of, notes=notes
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partition_expr: Column | None = None,
    ) -> None:
        """Rewrite the affected partitions with ``merge_fn(existing rows, updates_df)``.

        ``partition_expr`` derives each row's partition name, such as a date or month. If omitted,
        the table has a single partition.
        """
        if partition_expr is None:
            self.put(_WHOLE_TABLE, merge_fn(self.read(), updates_df))
            return
        data_dir = self._new_folder()
        part_col = coalesce(partition_expr.cast("string"), lit("none")).alias("part")
        with cached(updates_df):
            affected_parts = [
                row.part for row in updates_df.select(part_col).distinct().collect()
            ]
            if affected_parts:
                merged_df = merge_fn(self.read(affected_parts), updates_df)
                write_table(
                    merged_df.select("*", part_col),
                    f"{self._path}/{data_dir}",
                    ["part"],
                )
                self._publish(
                    merged_df.schema,
                    {name: f"{data_dir}/part={name}" for name in affected_parts},
                )

    def unused_folders(self) -> list[str]:
        """List directories unreferenced by the current version, for a retention policy to expire."""
        referenced_dirs = {
            part_dir.split("/")[1] for part_dir in self._state["parts"].values()
        }
        names = storage.list_names(self._spark, f"{self._path}/data")
        return [
            f"{self._path}/data/{name}" for name in names if name not in referenced_dirs
        ]

    def _new_folder(self) -> str:
        return f"data/{uuid.uuid4().hex}"

    def _written(self, df: DataFrame) -> str:
        data_dir = self._new_folder()
        write_table(df, f"{self._path}/{data_dir}")
        return data_dir

    def _written_by_part(self, df: DataFrame) -> dict[str, str]:
        data_dir = self._new_folder()
        write_without_shuffle(df, f"{self._path}/{data_dir}", ["part"])
        return {
            name.removeprefix("part="): f"{data_dir}/{name}"
            for name in storage.list_names(self._spark, f"{self._path}/{data_dir}")
            if name.startswith("part=")
        }

    def _publish(
        self,
        schema: StructType,
        new_parts: dict[str, str],
        dropped_parts: Collection[str] = (),
        loads: Sequence[str] = (),
        notes: dict | None = None,
    ) -> None:
        retained_parts = {
            name: path
            for name, path in self._state["parts"].items()
            if name not in dropped_parts
        }
        state = {
            "parts": {**retained_parts, **new_parts},
            "loads": [*self._state["loads"], *loads],
            "notes": notes or self._state["notes"],
            "schema": schema.jsonValue(),
        }
        self._manifest.publish(state)
        self._state = state
