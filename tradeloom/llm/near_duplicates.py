"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Compute one signature per document and deduplicate documents with identical shingle sets.
2. Index the remaining documents by (coordinate, value) *pair*. Two documents can only reach the
   collision threshold if their *prefixes* (the rarest few pairs of each) overlap. This filters out
   most documents, which share too few pairs, including those that only quote a common passage.
3. Partition the candidates into bounded-size blocks by *anchor*, the document they share the most
   pairs with. Self-join each block, counting collisions by prefix and skip merging and verifying
   matches on the full shingle sets. Each anchor is replicated to all of its blocks, so a very large
   group of near duplicates is connected without cross-block comparisons.
4. Probe each document against every other block where a higher-ranked group contains one of its
   prefix pairs. This covers all document pairs not yet connected and skips pairs within a group.
5. Compute connected components over the edges between groups.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom.llm import ragged
from tradeloom.llm.block_join import BlockIndex, MatchCriteria, DocumentSketch
from tradeloom.llm.components import connected_components
from tradeloom.llm.execution import (
    Columns,
    annotate_documents,
    slice_by_size,
    sanitize_text,
)
from tradeloom.llm.keyed import (
    replicate_rows,
    aggregate_for_skew_join,
    filter_by_key_bitmap,
)
from tradeloom.llm.minhash import (
    SHINGLE_DTYPE,
    match_threshold,
    compute_shingle_sets,
    signature,
)
from tradeloom.llm.texts import TextBatch
from tradeloom.session import checkpoint

_ANCHOR, _RESIDENT, _VISITOR = range(3)
_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class MinHashOptions:
    """Similarity and partitioning settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        similarity_percent: Minimum Jaccard similarity, in percent, for two documents to match.
        coordinates: MinHash signature length.
        miss_rate: Probability that a pair exactly at the similarity threshold has too few
            collisions to be compared. Determines the collision threshold. The false negative rate
            drops sharply for more similar pairs.
        block_documents, block_shingles: Approximate block size limits. These do not affect results.
    """

    shingle_words: int = 5
    similarity_percent: int = 75
    coordinates: int = 64
    miss_rate: float = 1e-6
    block_documents: int = 200
    block_shingles: int = 2_000_000

    def link_rule(self) -> MatchCriteria:
        """Return the minimum collision count and similarity required for a match."""
        min_collisions = match_threshold(
            self.coordinates, self.similarity_percent / 100, self.miss_rate
        )
        return MatchCriteria(min_collisions, self.similarity_percent)


def find_near_duplicates(
    documents: DataFrame,
    options: MinHashOptions = MinHashOptions(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` for each integer key.

    ``component_id`` is the smallest key in the connected component, and that document is marked as
    kept. Null texts and texts without words have no shingles and never match. Rows with the same
    key count as one document, represented by the text with the smallest hash. Rows with a null key
    are excluded. Other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(
        F.col(key).cast("long").alias("doc"), sanitize_text(text).alias("text")
    )
    texts = texts.where(F.col("doc").isNotNull())
    signatures = checkpoint(_compute_signatures(texts, options))
    first_doc = F.min(F.struct("doc", "n_shingles", "signature")).alias("first")
    distinct_docs = (
        signatures.where(F.col("n_shingles") > 0).groupBy("digest").agg(first_doc)
    )
    distinct_docs = checkpoint(distinct_docs.select("digest", "first.*"))

    candidates = checkpoint(_find_candidates(distinct_docs, options))
    shingled_docs = checkpoint(_with_shingle_sets(candidates, texts, options))
    grouped = checkpoint(_join_within_blocks(shingled_docs, options))
    edges = grouped.select("doc", "group").union(
        _join_across_blocks(grouped, shingled_docs, options)
    )

    components = connected_components(edges).withColumnRenamed("node", "doc")
    components_by_digest = distinct_docs.join(components, "doc", "left").select(
        "digest", F.coalesce("component", "doc").alias("component")
    )
    component = F.coalesce("component", "doc")
    return signatures.join(components_by_digest, "digest", "left").select(
        F.col("doc").alias(key),
        "n_shingles",
        component.alias("component_id"),
        (F.col("doc") == component).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame,
    options: MinHashOptions = MinHashOptions(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per component, preserving all columns. Rows with a null key are always kept."""
    dedup_results = find_near_duplicates(documents, options, key, text)
    duplicate_keys = checkpoint(
        dedup_results.where(~F.col("kept") | (F.col("n_rows") > 1)).select(key, "kept")
    )
    canonical_row = F.min_by(F.struct("*"), F.xxhash64(sanitize_text(text))).alias(
        "row"
    )
    deduplicated = (
        filter_by_key_bitmap(documents, key, duplicate_keys, keep="maybe")
        .groupBy(key)
        .agg(canonical_row)
        .join(duplicate_keys.where(~F.col("kept")), key, "left")
        .where(F.col("kept").isNull())
        .select("row.*")
    )
    return filter_by_key_bitmap(documents, key, duplicate_keys, keep="never").union(
        deduplicated
    )


def _compute_signatures(texts: DataFrame, options: MinHashOptions) -> DataFrame:
    """Compute the size, 128-bit digest and MinHash signature of each document's shingle set."""

    def sketch_batch(batch: TextBatch) -> Columns:
        shingle_sets = compute_shingle_sets(batch, options.shingle_words)
        signatures = np.array(
            [signature(shingles, options.coordinates) for shingles in shingle_sets],
            np.uint32,
        )
        offsets = np.arange(len(shingle_sets) + 1) * options.coordinates
        return {
            "n_shingles": np.array([len(shingles) for shingles in shingle_sets]),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                pa.binary(),
            ),
            "signature": ragged.to_list_array(
                signatures.view(np.int32).ravel(), offsets
            ),
        }

    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    canonical_sketch = F.min(
        F.struct("text_hash", "n_shingles", "digest", "signature")
    ).alias("chosen")
    return (
        annotate_documents(
            hashed,
            "text",
            sketch_batch,
            "n_shingles long, digest binary, signature array<int>",
        )
        .groupBy("doc")
        .agg(canonical_sketch, F.count("*").alias("n_rows"))
        .select(
            "doc", "n_rows", "chosen.n_shingles", "chosen.digest", "chosen.signature"
        )
    )


def _find_candidates(distinct_docs: DataFrame, options: MinHashOptions) -> DataFrame:
    """Return documents with enough shared pairs to possibly match, with their prefix and anchor."""
    min_collisions = options.link_rule().collisions
    entries = distinct_docs.select(
        "doc", F.posexplode("signature").alias("coordinate", "value")
    )
    pair = F.col("value").cast("long") * options.coordinates + F.col("coordinate")
    postings = entries.select("doc", pair.alias("pair"))
    # A posting list's leader is a pseudorandom member, so it most likely belongs to the largest group.
    posting_stats = aggregate_for_skew_join(
        postings, "pair", length=F.count("*"), leader=F.min_by("doc", F.hash("doc"))
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("length", "pair", "leader")))
    return (
        postings.join(posting_stats.where(F.col("length") > 1), "pair")
        .groupBy("doc")
        .agg(rarest_first.alias("shared"))
        .where(F.size("shared") >= min_collisions)
        .join(distinct_docs.select("doc", "n_shingles"), "doc")
        .select(
            "doc",
            "n_shingles",
            F.slice("shared.pair", 1, F.size("shared") - min_collisions + 1).alias(
                "prefix"
            ),
            _array_mode(F.col("shared.leader")).alias("anchor"),
        )
    )


def _array_mode(values: Column) -> Column:
    def with_count(value: Column) -> Column:
        count = F.size(values) - F.size(F.array_remove(values, value))
        return F.struct(count.alias("count"), value.alias("value"))

    return F.array_max(F.transform(F.array_distinct(values), with_count)).value


def _with_shingle_sets(
    candidates: DataFrame, texts: DataFrame, options: MinHashOptions
) -> DataFrame:
    """Add each candidate's shingle set and block counts for its anchor and for itself as an anchor."""
    required_blocks = F.greatest(
        F.count("*") / options.block_documents,
        F.sum("n_shingles") / options.block_shingles,
    )
    block_counts = aggregate_for_skew_join(
        candidates, "anchor", blocks=F.ceil(required_blocks)
    )
    with_block_counts = candidates.join(block_counts, "anchor").join(
        block_counts.toDF("doc", "own_blocks"), "doc", "left"
    )

    def shingle_batch(batch: TextBatch) -> Columns:
        shingle_sets = compute_shingle_sets(batch, options.shingle_words)
        return {
            "shingles": pa.array(
                [shingles.tobytes() for shingles in shingle_sets], pa.binary()
            )
        }

    canonical_text = F.min_by("text", F.xxhash64("text")).alias("text")
    candidate_texts = (
        filter_by_key_bitmap(texts, "doc", candidates, keep="maybe")
        .groupBy("doc")
        .agg(canonical_text)
    )
    return annotate_documents(
        with_block_counts.join(candidate_texts, "doc"),
        "text",
        shingle_batch,
        "shingles binary",
    ).drop("text")


def _join_within_blocks(shingled_docs: DataFrame, options: MinHashOptions) -> DataFrame:
    """Self-join each block, returning each document's prefix, ``group`` and group ``reach``."""

    def assign_blocks(
        df: DataFrame, role: int, anchor_col: str, block_count_col: str
    ) -> DataFrame:
        return df.select(
            F.xxhash64(anchor_col, "number").alias("block"),
            F.lit(role).alias("role"),
            F.col(block_count_col).alias("blocks"),
            F.col("doc").alias("group"),
            "doc",
            "prefix",
            "shingles",
        )

    members = shingled_docs.where(F.col("doc") != F.col("anchor"))
    members = members.withColumn("number", F.pmod(F.xxhash64("doc"), "blocks"))
    anchors = replicate_rows(
        shingled_docs, "own_blocks", "number", options.block_documents
    )
    member_rows = assign_blocks(members, _RESIDENT, "anchor", "blocks")
    anchor_rows = assign_blocks(anchors, _ANCHOR, "doc", "own_blocks")
    criteria = options.link_rule()

    def cluster_block(rows: Iterator[dict]) -> Iterator[tuple]:
        block_rows = list(rows)
        index = BlockIndex(
            [_row_to_sketch(row, options) for row in block_rows], criteria
        )
        index.connect_residents()
        anchor_block_counts = {
            row["doc"]: row["blocks"] for row in block_rows if row["role"] == _ANCHOR
        }
        for row, group in zip(block_rows, index.groups.tolist(), strict=True):
            yield row["block"], row["doc"], row[
                "prefix"
            ], group, anchor_block_counts.get(group, 0)

    schema = "block long, doc long, prefix array<long>, group long, reach long"
    return _map_blocks(member_rows.union(anchor_rows), cluster_block, schema)


def _join_across_blocks(
    grouped: DataFrame, shingled_docs: DataFrame, options: MinHashOptions
) -> DataFrame:
    """Find edges between groups by probing documents against other blocks.

    Blocks with many probes are salted and replicated so the probes can be processed in parallel.
    """
    probes = checkpoint(_visits(grouped))
    salt_counts = aggregate_for_skew_join(
        probes, "block", sittings=F.ceil(F.count("*") / options.block_documents)
    )
    probe_salt = F.pmod(F.xxhash64("doc"), "sittings") + 1
    all_salts = F.sequence(F.lit(1), "sittings")
    probe_side = probes.join(salt_counts, "block").withColumn("sitting", probe_salt)
    build_side = grouped.join(salt_counts, "block").withColumn(
        "sitting", F.explode(all_salts)
    )
    salted_cols = ["doc", "group", F.xxhash64("block", "sitting").alias("block")]
    salted_rows = probe_side.select(*salted_cols, F.lit(_VISITOR).alias("role")).union(
        build_side.select(*salted_cols, F.lit(_RESIDENT))
    )
    criteria = options.link_rule()

    def probe_block(rows: Iterator[dict]) -> Iterator[tuple]:
        for role, role_rows in groupby(rows, itemgetter("role")):
            sketches = (_row_to_sketch(row, options) for row in role_rows)
            if role == _RESIDENT:
                index = BlockIndex(list(sketches), criteria)
            else:
                yield from index.links_of(sketches)

    shingle_sets = shingled_docs.select("doc", "prefix", "shingles")
    return _map_blocks(
        salted_rows.join(shingle_sets, "doc"), probe_block, "group long, other long"
    )


def _visits(grouped: DataFrame) -> DataFrame:
    """Return a (``block``, ``doc``, ``group``) row for each block that a document must probe.

    Groups are ranked by the number of blocks they span, so outside documents are shuffled to a very
    large group rather than the reverse. Posting lists are joined per block, never per document.
    """
    rank = F.struct("reach", "group")
    posting_lists = checkpoint(
        grouped.select(
            "block", "doc", rank.alias("rank"), F.explode("prefix").alias("pair")
        )
        .groupBy("pair", "block")
        .agg(
            F.collect_list(F.struct("doc", "rank")).alias("members"),
            F.min("rank").alias("lowest"),
            F.max("rank").alias("highest"),
        )
    )
    pair_stats = aggregate_for_skew_join(
        posting_lists, "pair", top=F.max("highest"), blocks=F.count("*")
    )
    lower_ranked = posting_lists.join(
        pair_stats.where(F.col("blocks") > 1), "pair"
    ).where("lowest < top")
    lower_ranked = checkpoint(
        lower_ranked.selectExpr("pair", "block AS home", "members", "lowest")
    )
    probe_docs = F.filter("members", lambda member: member.rank < F.col("highest"))
    return (
        lower_ranked.join(posting_lists.select("pair", "block", "highest"), "pair")
        .where("lowest < highest AND home != block")
        .groupBy("home", "block")
        .agg(
            F.array_distinct(F.flatten(F.collect_list(probe_docs))).alias("travellers")
        )
        .select("block", F.inline("travellers"))
        .select("block", "doc", "rank.group")
    )


def _map_blocks(
    df: DataFrame, block_fn: Callable[[Iterator[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream rows through ``block_fn``, calling it once per block."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = groupby(_iter_records(batches), itemgetter("block"))
        results = (result for _, block in blocks for result in block_fn(block))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), column_names)

    column_names = StructType.fromDDL(schema).names
    sorted_df = df.repartition("block").sortWithinPartitions(
        "block", "role", "group", "doc"
    )
    return sorted_df.mapInArrow(process_partition, schema)


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for chunk in slice_by_size(batch, pc.binary_length(batch["shingles"])):
            yield from chunk.to_pylist()


def _row_to_sketch(row: dict, options: MinHashOptions) -> DocumentSketch:
    shingles = np.frombuffer(row["shingles"], SHINGLE_DTYPE)
    num_coords = options.coordinates
    pairs = signature(shingles, num_coords).view(np.int32).astype(
        np.int64
    ) * num_coords + np.arange(num_coords)
    ordered_pairs = [
        *row["prefix"],
        *sorted(set(pairs.tolist()).difference(row["prefix"])),
    ]
    return DocumentSketch(
        np.array(ordered_pairs), len(row["prefix"]), shingles, row["group"]
    )
