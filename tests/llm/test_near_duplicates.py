"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_by_doc_id,
    generate_text,
)
from tradeloom.llm import near_duplicates
from tradeloom.llm.components import connected_components
from tradeloom.llm.minhash import match_threshold, signature
from tradeloom.llm.near_duplicates import (
    MinHashOptions,
    drop_near_duplicates,
    find_near_duplicates,
)


def shingles_of(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


def mutate_words(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled_texts() -> list[str | None]:
    """Mix duplicates, near-threshold clusters, chained edits, a shared passage and edge cases."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO ",
        "Été",
        "été",
        *[generate_text(0)] * 40,
    ]
    for seed in (1, 2, 3):
        texts += [
            mutate_words(generate_text(seed, 120), rng.randint(1, 4), rng)
            for _ in range(50)
        ]
    for _ in range(40):
        texts.append(mutate_words(texts[-1], 2, rng))
    texts += [
        f"{generate_text(4, 70)} {generate_text(seed, rng.randint(5, 40))}"
        for seed in range(100, 160)
    ]
    for prefix, size in (("exact", 79), ("short", 78)):
        words = [f"{prefix}{i}" for i in range(104)]
        texts += [" ".join(words), " ".join(words[:size])]
    texts += [
        generate_text(5, 30_000),
        mutate_words(generate_text(5, 30_000), 500, rng),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("block_documents", [200, 4])
def test_components_match_brute_force_comparison(spark, tangled_texts, block_documents):
    shingle_sets = list(map(shingles_of, tangled_texts))
    edges = []
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(left_shingles & right_shingles)
        if overlap and 100 * overlap >= 75 * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            edges.append((left_id, right_id))
    expected = reference_connected_components(len(shingle_sets), edges)

    options = MinHashOptions(block_documents=block_documents)
    actual = collect_sorted_by_doc_id(
        find_near_duplicates(make_documents_df(spark, tangled_texts), options)
    )
    assert [row.n_shingles for row in actual] == list(map(len, shingle_sets))
    assert [row.component_id for row in actual] == expected
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)


def test_large_cluster_needs_no_cross_block_comparisons(spark, monkeypatch):
    original_visits = near_duplicates._visits
    recorded_counts = []

    def count_visits(grouped):
        visits = original_visits(grouped)
        recorded_counts.append(
            (visits.count(), grouped.select("block").distinct().count())
        )
        return visits

    monkeypatch.setattr(near_duplicates, "_visits", count_visits)
    rng = random.Random(2)
    base_text = generate_text(1, 200)
    documents = make_documents_df(
        spark, [mutate_words(base_text, 1, rng) for _ in range(3000)]
    )
    assert {row.component_id for row in find_near_duplicates(documents).collect()} == {
        0
    }
    assert recorded_counts == [(0, 15)]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, generate_text(1)),
        (2, generate_text(1).upper()),
        (4, generate_text(2)),
        (4, generate_text(2)),
        (5, None),
        (6, ""),
    ]
    rows += [
        (None, generate_text(1)),
        (None, generate_text(1)),
        (7, generate_text(3)),
        (7, generate_text(4)),
    ]
    colliding_columns = dict.fromkeys(
        ["kept", "row", "component_id", "doc"], F.lit("mine")
    )
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        colliding_columns
    )
    result_df = drop_near_duplicates(documents)
    actual = result_df.collect()
    assert result_df.dtypes == documents.dtypes
    assert sorted(row.doc_id or 0 for row in actual) == [0, 0, 2, 4, 5, 6, 7]
    assert set(actual) <= set(documents.collect())


def test_empty_input_has_no_clusters(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_minhash_collisions_follow_binomial_distribution():
    rng = np.random.default_rng(3)
    collisions = []
    for _ in range(2000):
        hashes = rng.integers(0, 2**64, 80, np.uint64)
        collisions.append(
            np.sum(signature(hashes[:70], 64) == signature(hashes[10:], 64))
        )
    assert (np.mean(collisions), np.var(collisions)) == pytest.approx((48, 12), abs=1)
    assert min(collisions) >= match_threshold(64, 0.75, 1e-6) == 30


def test_connected_components_handles_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(60), 60)
    edges = [*pairwise(path), *((99, leaf) for leaf in range(60, 98)), (98, 98)]
    result_df = connected_components(
        spark.createDataFrame(edges * 2, "one long, other long")
    )
    expected = enumerate(reference_connected_components(100, edges))
    assert sorted(result_df.collect()) == [
        (node, component_id) for node, component_id in expected if node != component_id
    ]
