"""Vector best-fit bin packing of document pieces into training sequences.

Each sequence has three capacity limits: tokens, documents and attention cost. With per-document
masking, attention cost is the sum of squared piece lengths. Pieces are placed longest first. Among
the open sequences with capacity in every dimension, the best fit minimizes either the weighted norm
of the residual capacity or the weighted dot product of the residual and the piece's demand.

Pieces are hash-partitioned into bounded-size shards that are packed independently. Each shard is a
representative sample of the lengths, so the overhead is about one partial sequence per shard.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom.llm.execution import ship_library
from tradeloom.session import checkpoint, get_shuffle_partitions

PackingHeuristic = Literal["residual_norm", "dot_product"]

_SCARCITY_EXPONENT = 32


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits. Attention defaults to the cost of one full-length piece."""

    tokens: int = 4096
    documents: int = 512
    attention: int | None = None

    def vector(self) -> np.ndarray:
        """Return the three limits in the order used by ``compute_resource_demands``."""
        return np.array([self.tokens, self.documents, self.attention or self.tokens**2])


def compute_resource_demands(lengths: np.ndarray) -> np.ndarray:
    """Return each piece's demand vector: token count, document count (1) and attention cost."""
    return np.column_stack([lengths, np.ones_like(lengths), lengths**2])


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    heuristic: PackingHeuristic = "residual_norm",
    key_cols: Sequence[str] = ("doc_id", "piece"),
    shard_size: int = 8192,
) -> DataFrame:
    """Pack pieces into sequences by ``length``, adding or replacing ``sequence_id`` and ``offset``.

    Every row is placed exactly once, including duplicates and rows with null keys. A null length
    counts as 0. Ties on length are broken by ``key_cols``, and ties on fit go to the sequence opened
    first. All other columns are shuffled with the rows, so drop unneeded ones beforehand. Empty
    input produces empty output.

    Raises:
        ValueError: If a length is negative or would not fit into an empty sequence.
    """
    if heuristic not in ("residual_norm", "dot_product"):
        raise ValueError(f"Unknown packing rule {heuristic!r}")
    spark = pieces.sparkSession
    ship_library(spark)
    pieces = checkpoint(pieces.drop("sequence_id", "offset"))
    num_pieces, min_length, max_length = pieces.agg(
        F.count("*"), F.min("length"), F.max("length")
    ).first()
    if (min_length or 0) < 0 or (
        compute_resource_demands(np.array([max_length or 0])) > capacity.vector()
    ).any():
        raise ValueError(
            f"Pieces of {min_length} to {max_length} tokens do not all fit {capacity}"
        )
    num_shards = max(1, math.ceil(num_pieces / shard_size))
    sort_keys = [(key, "ascending") for key in key_cols]

    def pack_shard(shard: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(shard["row"]).sort_by(sort_keys)
        lengths = rows["length"].fill_null(0).to_numpy().astype(np.int64)
        local_ids, offsets = pack_best_fit(lengths, capacity, heuristic)
        sequence_ids = local_ids * num_shards + shard["shard"][0].as_py()
        return rows.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    # Shard by row position in the checkpoint: it is stable across retries and, unlike keys, unique.
    shard_id = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(num_shards)
    ).cast("int")
    placement_schema = StructType.fromDDL("sequence_id long, offset long")
    return (
        pieces.select(shard_id.alias("shard"), F.struct("*").alias("row"))
        .repartitionById(min(num_shards, get_shuffle_partitions(spark)), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, StructType([*pieces.schema, *placement_schema]))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed pieces into one row per sequence with ``token_ids`` and ``piece_lengths``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    lengths = F.col("parts.length").alias("piece_lengths")
    return sequences.select("sequence_id", token_ids.alias("token_ids"), lengths)


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity, heuristic: PackingHeuristic
) -> tuple[np.ndarray, np.ndarray]:
    """Run best-fit decreasing packing and return each piece's sequence ID and token offset."""
    limits = capacity.vector()
    demands = compute_resource_demands(lengths)
    weights = _compute_dimension_weights(demands, limits) / limits.astype(float) ** 2
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    free_capacity = np.repeat(limits[:, None], len(lengths), axis=1)
    num_open = 0
    for piece_idx in np.argsort(-lengths, kind="stable"):
        demand = demands[piece_idx]
        candidates = np.flatnonzero(free_capacity[0, :num_open] >= demand[0])
        residual = free_capacity[:, candidates] - demand[:, None]
        fits = (residual[1] >= 0) & (residual[2] >= 0)
        if fits.any():
            costs = (
                weights @ residual**2.0
                if heuristic == "residual_norm"
                else weights * demand @ residual
            )
            sequence_id = candidates[np.where(fits, costs, np.inf).argmin()]
        else:
            sequence_id, num_open = num_open, num_open + 1
        sequence_ids[piece_idx], offsets[piece_idx] = (
            sequence_id,
            limits[0] - free_capacity[0, sequence_id],
        )
        free_capacity[:, sequence_id] -= demand
    return sequence_ids, offsets


def _compute_dimension_weights(demands: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Weight each dimension exponentially by its load relative to the most constrained dimension."""
    load = demands.sum(axis=0) / limits
    return np.exp(_SCARCITY_EXPONENT * (load / load.max() - 1))
