from __future__ import annotations

import random
import re
from itertools import batched, combinations, pairwise

import numpy as np

from flowsift.llm import near_duplicates, queries
from flowsift.llm.components import find_component_roots
from flowsift.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.building import read_rows
from tests.llm.texts import (
    documents,
    replace_words,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted_tuples,
)


def longest_common_subsequence(left, right):
    row = np.zeros(len(right) + 1, int)
    for symbol in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == symbol))
        )
    return row[-1]


def brute_force_clusters(texts):
    words = {
        doc_id: re.findall(r"[^\W_]+", text.lower()) for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: list(map(hash, zip(*(doc_words[offset:] for offset in range(5)))))
        for doc_id, doc_words in words.items()
    }
    shingle_sets, clusters = {
        doc_id: set(doc_shingles) for doc_id, doc_shingles in shingles.items()
    }, {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        left, right = shingles[left_id], shingles[right_id]
        threshold = max(4 * max(len(left), len(right)), 1)
        is_candidate = (
            5 * sum(shingle in shingle_sets[right_id] for shingle in left) >= threshold
        )
        if (
            words[left_id] == words[right_id]
            or is_candidate
            and 5 * longest_common_subsequence(left, np.array(right)) >= threshold
        ):
            min_id, max_id = sorted((clusters[left_id], clusters[right_id]))
            clusters = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


def make_adversarial_corpus():
    """Build a corpus of borderline near-duplicates, a chain of incremental edits, shared boilerplate, and reordered text."""
    rng = random.Random(3)
    base = random_text("cloud", 104)
    variants = [
        replace_words(base, rng.sample(range(104), rng.randint(2, 5)), n)
        for n in range(60)
    ]
    chain = [
        replace_words(random_text("chain", 104), range(5, 5 + 18 * step, 6))
        for step in range(6)
    ]
    boilerplate = [
        f"{random_text('boilerplate', 70)} {random_text(n, 30)}" for n in range(30)
    ]
    halves = random_text("first half", 60), random_text("second half", 60)
    edge_cases = [
        " ".join(halves),
        " ".join(halves[::-1]),
        "la " * 100,
        "la " * 90,
        "la " * 30,
        variants[0].upper() + "!",
    ]
    texts = [*variants, *chain, *boilerplate, *edge_cases, *[chain[2]] * 40]
    rng.shuffle(texts)
    return dict(enumerate(texts, -5))


def test_clusters_match_brute_force_alignment(spark, without_broadcasts):
    texts = make_adversarial_corpus()
    clusters_df = near_duplicate_classes(documents(spark, texts.items()))
    assert dict(
        collect_sorted_tuples(clusters_df, "doc_id", "class_id")
    ) == brute_force_clusters(texts)


def swap_adjacent_blocks(text, swap_indices):
    """Split the text into 15-word blocks and swap the block at each given index with the next one."""
    blocks = list(map(" ".join, batched(text.split(), 15)))
    for index in swap_indices:
        blocks[index : index + 2] = blocks[index + 1], blocks[index]
    return " ".join(blocks)


def test_finds_all_order_dependent_matches(spark):
    rng, texts = random.Random(5), []
    for group_id in range(4):
        base = random_text(("family", group_id), 180)
        permutations = (
            swap_adjacent_blocks(base, rng.choices(range(11), k=2 + group_id % 2))
            for _ in range(45)
        )
        texts += [
            replace_words(text, rng.sample(range(180), n % 2), n)
            for n, text in enumerate(permutations)
        ]
    texts = dict(enumerate(texts))
    clusters_df = near_duplicate_classes(documents(spark, texts.items()))
    assert dict(
        collect_sorted_tuples(clusters_df, "doc_id", "class_id")
    ) == brute_force_clusters(texts)


def test_large_clusters_with_reordered_shingles_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    parts = (random_text("head", 60), random_text("tail", 140))
    cluster_size = 600
    pair_counts = []
    permutations = " ".join(parts), " ".join(parts[::-1])
    texts = {
        n: replace_words(permutations[n % 2], [n // 2 % 200], n)
        for n in range(2 * cluster_size)
    }
    original_with_words = near_duplicates._with_words

    def with_words_spy(pairs, words):
        pair_counts.append(pairs.count())
        return original_with_words(pairs, words)

    monkeypatch.setattr(near_duplicates, "_with_words", with_words_spy)
    clusters_df = near_duplicate_classes(documents(spark, texts.items()))
    assert dict(collect_sorted_tuples(clusters_df, "doc_id", "class_id")) == {
        n: n % 2 for n in texts
    }
    _, *cross_cluster_counts = pair_counts
    assert 0 < sum(cross_cluster_counts) <= 3 * cluster_size


def test_job_assigns_every_document_to_its_cluster(spark, small_dir):
    expected = brute_force_clusters(
        {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    )
    actual = collect_sorted_tuples(
        queries.find_near_duplicates(spark, small_dir),
        "doc_id",
        "class_id",
        "is_duplicate",
    )
    assert actual == sort_rows(
        (doc_id, cluster_id, cluster_id != doc_id)
        for doc_id, cluster_id in expected.items()
    )


def test_sketch_is_sensitive_to_order_and_repeat_count():
    minhash = OrderMinHash(shingle_words=1)
    multipliers = (
        np.random.default_rng(0).integers(2**32, size=400, dtype=np.uint32) | 1
    )

    def collision_rate(left, right):
        return np.mean(
            np.equal(
                *(
                    minhash.buckets(np.array(x, np.uint32).tobytes(), multipliers)
                    for x in (left, right)
                )
            )
        )

    assert collision_rate(range(100), range(100)) == 1
    assert collision_rate(range(100), range(99, -1, -1)) == 0
    assert 0.05 < collision_rate([7] * 100, [7] * 50) < 0.2


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = edge_case_rows()
    long_near_duplicate = 2000, replace_words(
        random_text("long", 40_000), range(0, 40_000, 100)
    )
    docs_df = documents(
        spark,
        [
            *rows,
            long_near_duplicate,
            (None, random_text("repeated", 70)),
            (2001, "One."),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        row for row in set(rows) if row[1] != ""
    )


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*pairwise(chain), *((150, leaf) for leaf in range(100, 200)), (300, 300)]
    roots = dict(
        find_component_roots(
            spark.createDataFrame(edges, "one bigint, other bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 200), 100)
