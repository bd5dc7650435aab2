"""Size-bounded sampling of labelled rows for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipehouse.scratch import materialize


def _build_membership_predicate(hash_expr: str, hashes: list[int]) -> str:
    """Build an ``IN`` predicate that Spark can push below the join with the labels, so only matching texts are shuffled."""
    return (
        f"{hash_expr} IN ({', '.join(f'{value}L' for value in hashes)})"
        if hashes
        else "false"
    )


@dataclass(frozen=True)
class SampleLimit:
    """Limits a sample to ``rows`` distinct rows and ``text_bytes`` total bytes of text."""

    rows: int
    text_bytes: int

    def draw(
        self, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Deterministically sample whole rows in id hash order, skipping ids whose rows exceed the remaining budget."""
        hash_expr = f"xxhash64(bigint({id_column}))"
        candidate_hashes = [
            row.lot
            for row in labelled.selectExpr(f"{hash_expr} AS lot")
            .orderBy("lot")
            .head(self.rows)
        ]
        candidates = materialize(
            labelled.where(
                _build_membership_predicate(hash_expr, candidate_hashes)
            ).distinct()
        )
        sizes = candidates.groupBy(F.expr(hash_expr)).agg(
            F.count("*"), F.coalesce(F.sum(F.octet_length(text_column)), F.lit(0))
        )
        selected_hashes = []
        remaining_rows = self.rows
        remaining_bytes = self.text_bytes
        for id_hash, row_count, byte_count in sorted(sizes.collect()):
            if row_count <= remaining_rows and byte_count <= remaining_bytes:
                selected_hashes.append(id_hash)
                remaining_rows = remaining_rows - row_count
                remaining_bytes = remaining_bytes - byte_count
        return candidates.where(_build_membership_predicate(hash_expr, selected_hashes))
