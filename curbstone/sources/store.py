"""Parquet output tables with atomic commits, so readers never see a partial write."""

import json
import logging
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbstone.operators.stacking import create_small_table
from curbstone.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with atomic, manifest-based commits. Concurrent writers are not supported.

    Each write is staged in ``_drafts`` and committed by publishing a numbered manifest. Replaced folders then move
    to ``_superseded``, and the staged data moves to the table root as ``_version=<name>``. As a result, an
    interrupted write leaves the table consistent, a job can read the table it is overwriting, and
    ``spark.read.parquet`` on the root sees only current rows. As with any overwrite, DataFrames created before a
    commit must be reloaded. Nothing is deleted: cleaning up ``_superseded`` is left to a retention job.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return files.exists(self.spark, self._manifest_path(1))

    def read(self, or_empty: StructType | str | None = None) -> DataFrame:
        """Read the latest snapshot. If none exists, return an empty DataFrame when ``or_empty`` gives a schema."""
        manifest = self._manifest()
        if manifest["number"] == 0:
            if or_empty is None:
                raise FileNotFoundError(f"No finished table at {self.path}")
            return create_small_table(self.spark, [], or_empty)
        schema = StructType.fromJson(manifest["schema"])
        if not manifest["folders"]:
            return create_small_table(self.spark, [], schema)
        folders = [
            files.escape_glob(f"{self.path}/{folder}") for folder in manifest["folders"]
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*schema.names)

    def write(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._commit(self._manifest(), df.schema, [], self._draft(df))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        manifest = self._manifest()
        self._commit(manifest, df.schema, manifest["folders"], self._draft(df))

    def replace_partitions(self, data: DataFrame | Iterable[DataFrame]) -> None:
        """Overwrite only the partitions present in ``data``, which may be one DataFrame or several."""
        manifest, staged = self._manifest(), []
        for df in [data] if isinstance(data, DataFrame) else data:
            staged += self._draft(df)
        if staged:
            replaced = {posixpath.basename(folder) for folder in staged}
            retained = [
                folder
                for folder in manifest["folders"]
                if posixpath.basename(folder) not in replaced
            ]
            self._commit(manifest, df.schema, retained, staged)

    def _draft(self, df: DataFrame) -> list[str]:
        version = f"_version=v{uuid.uuid4().hex[:16]}"
        target = f"{self.path}/_drafts/{version}"
        df.write.parquet(target, partitionBy=self.partition_by)
        if self.partition_by is None:
            return [version]
        return [
            f"{version}/{partition}"
            for partition in files.list_names(
                self.spark, target, f"{self.partition_by}="
            )
        ]

    def _commit(
        self,
        previous_manifest: dict,
        schema: StructType,
        retained: list[str],
        staged: list[str],
    ) -> None:
        number = previous_manifest["number"] + 1
        live_versions = set(map(_parse_version, retained))
        replaced = set(previous_manifest["folders"]).difference(retained)
        stale = {
            (
                folder
                if _parse_version(folder) in live_versions
                else _parse_version(folder)
            )
            for folder in replaced
        }
        moves = [(folder, f"_superseded/{number}/{folder}") for folder in sorted(stale)]
        moves += [
            (f"_drafts/{version}", version)
            for version in sorted(set(map(_parse_version, staged)))
        ]
        manifest = {
            "number": number,
            "folders": retained + staged,
            "moves": moves,
            "schema": schema.jsonValue(),
        }
        files.publish_text(
            self.spark, self._manifest_path(number), json.dumps(manifest)
        )
        self._finish_moves(manifest)
        log.info("Wrote change %d of %s", number, self.path)

    def _finish_moves(self, manifest: dict) -> None:
        """Apply pending moves. Also runs on table access, to recover from a writer interrupted after its commit."""
        moves = [
            (f"{self.path}/{source}", f"{self.path}/{target}")
            for source, target in manifest["moves"]
        ]
        if moves and files.exists(self.spark, moves[-1][0]):
            for source, target in moves:
                files.move(self.spark, source, target)

    def _manifest(self) -> dict:
        """Load the latest manifest. Numbers are consecutive, so binary search avoids a directory listing."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if latest_number == 0:
            return {"number": 0, "folders": []}
        manifest = json.loads(
            files.read_text(self.spark, self._manifest_path(latest_number))
        )
        self._finish_moves(manifest)
        return manifest

    def _manifest_path(self, number: int) -> str:
        return f"{self.path}/_manifests/{number}.json"


def _parse_version(folder: str) -> str:
    return folder.partition("/")[0]
