"""A write-ahead journal for recovering interrupted partition rewrites.

Spark deletes a partition before moving its replacement in, so a crash in between would lose the only copy of its
rows. A rewrite therefore stages its new rows first and then commits a manifest. The journal is stored with the table's
data, so it outlives the cluster and its catalog. Staged rows are removed once a rewrite completes or is aborted.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from swipehouse.folders import read_text_file, write_finished, write_text_file
from swipehouse.warehouse.partitions import Partition

# Like a truncated manifest, this marker commits nothing but indicates that the journal may contain staged rows.
_BEGUN = "begun"
_VACATED = "vacated"


@dataclass(frozen=True)
class PartitionRewrite:
    """A plan to overwrite ``partitions`` with the journal's staged rows, using ``file_counts`` where specified.

    Partitions in ``ready`` are staged as final data files, which only need to be moved into the table.
    """

    partitions: set[Partition]
    file_counts: dict[Partition, int]
    ready: frozenset[Partition] = frozenset()


class Journal:
    def __init__(self, spark: SparkSession, table_location: str):
        # Table readers ignore directories whose names start with an underscore.
        self._spark = spark
        self._note = f"{table_location}/_journal/pending.json"
        # Track progress in a separate file, so a crash while updating it cannot truncate the manifest.
        self._progress = f"{table_location}/_journal/progress"
        self.rows_folder = f"{table_location}/_journal/rows"

    def store(self, df: DataFrame, *partition_by: str) -> None:
        write_text_file(self._spark, self._note, _BEGUN)
        write_text_file(self._spark, self._progress, "")
        write_finished(df, self.rows_folder, *partition_by)

    def promise(self, rewrite: PartitionRewrite) -> None:
        manifest = [
            list(rewrite.partitions),
            list(rewrite.file_counts.items()),
            list(rewrite.ready),
        ]
        write_text_file(self._spark, self._note, json.dumps(manifest) + "\n")

    def pending(self) -> PartitionRewrite | None:
        """Return the pending rewrite, if any. A truncated manifest is uncommitted, so no partition was modified."""
        manifest_json = read_text_file(self._spark, self._note)
        if not manifest_json.endswith("\n"):
            return None
        partitions, file_counts, *ready = json.loads(manifest_json)
        file_counts = {tuple(partition): n for partition, n in file_counts}
        return PartitionRewrite(
            set(map(tuple, partitions)),
            file_counts,
            *(frozenset(map(tuple, ready_partitions)) for ready_partitions in ready),
        )

    def mark_vacated(self) -> None:
        write_text_file(self._spark, self._progress, _VACATED)

    def is_vacated(self) -> bool:
        """Return whether the target partitions' old rows were deleted, so any rows now in them came from the journal."""
        return read_text_file(self._spark, self._progress) == _VACATED

    def clear(self) -> None:
        """Invalidate the manifest, then purge the staged rows so that no copy survives a redaction or key rotation."""
        if read_text_file(self._spark, self._note):
            self.store(self._spark.range(0))
            write_text_file(self._spark, self._note, "")
