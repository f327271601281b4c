"""Near-duplicate detection with Order MinHash (Marçais et al., 2019), verified by banded alignment.

Each text is represented as a sequence of five-word shingles, ignoring case and punctuation. Two texts match if
their longest common subsequence (LCS) covers at least 80% of the longer one's shingles. Duplicate classes are the
connected components of the match graph.

Each LSH table samples a text's lowest-ranked shingles, labelled by occurrence number, and keeps them in text
order. Texts with the same sample share a bucket. Bucket size is not capped, and no match within a bucket is missed:

1. Texts with identical word sequences are deduplicated to one representative.
2. Every bucket member is aligned with the bucket's most central text, which resolves groups of near duplicates.
3. Texts in buckets that still span several classes go through an exact prefix filter (Xiao et al., 2008):
   two texts can only match if the rarest 20% of their shingles overlap. Texts that only share boilerplate,
   or fall just outside a duplicate group, are pruned and never paired.
4. Each remaining text is aligned with a single pivot of the other class. By the triangle inequality, this usually
   decides the result for the whole class, even if it has the same shingles in a different order. Members are only
   aligned individually if they differ enough from their pivot to still reach the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    length,
    max_by,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
)

from flowsift.llm.alignment import has_common_subsequence, lcs_length
from flowsift.llm.components import find_component_roots
from flowsift.llm.corpus import (
    DOCUMENT_KEY,
    split_batches_by_bytes,
    join_document_results,
    select_texts,
    exclude_documents,
)
from flowsift.llm.runs import isin_sorted, run_starts
from flowsift.llm.words import WordBatch, mix64, window_hashes
from flowsift.operators.dedup import first_row_per_key
from flowsift.operators.joins import (
    broadcast_if_small,
    join_wide,
    lookup_join_materialized,
)
from flowsift.sources.tables import create_empty_df, stage

_RANKS_AT_ONCE = 1 << 22
_ROUNDING = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity measure and LSH sketch used to generate candidate pairs.

    At the threshold, two texts have a Jaccard similarity of 2/3. With the defaults, they collide in a given
    table with probability of about (2/3)^3, and are missed by all tables with probability 0.0002.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tables: int = 24
    minima: int = 3

    def shingles(self, words: bytes) -> np.ndarray:
        return window_hashes(np.frombuffer(words, np.uint32), self.shingle_words)

    def labelled_shingles(self, words: bytes) -> np.ndarray:
        """Return shingle hashes in text order, with a distinct hash for each occurrence of a repeated shingle."""
        labels = self.shingles(words)
        sorted_labels = np.sort(labels)
        if (sorted_labels[1:] == sorted_labels[:-1]).any():
            occurrence = (np.arange(len(labels)) - run_starts(sorted_labels)).astype(
                np.uint64
            )
            labels[labels.argsort(kind="stable")] = np.where(
                occurrence, mix64(sorted_labels + occurrence), sorted_labels
            )
        return labels

    def buckets(self, words: bytes, multipliers: np.ndarray) -> np.ndarray:
        """Return the text's bucket in each table. Each table ranks shingles by hash times its odd multiplier."""
        labels = self.labelled_shingles(words)
        if not len(labels):
            return labels.view(np.int64)
        labels32 = labels.astype(np.uint32)
        minima = min(self.minima, len(labels))
        step = max(1, _RANKS_AT_ONCE // len(labels))
        positions = [
            np.sort(
                np.argpartition(
                    multipliers[start : start + step, None] * labels32, minima - 1
                )[:, :minima]
            )
            for start in range(0, len(multipliers), step)
        ]
        return (
            window_hashes(labels[np.concatenate(positions).ravel()], minima)[::minima]
            + multipliers
        ).view(np.int64)

    def needed(self, *lengths: int) -> int:
        """Return the minimum number of aligned shingles for texts of these lengths to match."""
        return math.ceil(self.threshold * max(lengths) - _ROUNDING)

    def linked(self, left: bytes, right: bytes) -> bool:
        left_shingles = self.shingles(left)
        right_shingles = self.shingles(right)
        return has_common_subsequence(
            left_shingles,
            right_shingles,
            self.needed(len(left_shingles), len(right_shingles)),
        )


def _word_sequences(texts: pa.Array) -> list[bytes]:
    words = WordBatch(texts)
    return [
        hashes.tobytes() for hashes in words.per_text(words.hashes().astype(np.uint32))
    ]


def _compute_sketches(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Compute each row's LSH ``buckets`` and a ``digest`` of its words, or of its raw text if it has no words."""
    multipliers = mix64(np.arange(minhash.tables)).astype(np.uint32) | 1

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            sequences = _word_sequences(batch["text"])
            contents = (
                words or batch["text"][row].as_py().encode()
                for row, words in enumerate(sequences)
            )
            digests = pa.array(map(xxhash.xxh3_128_digest, contents), pa.binary())
            buckets = pa.array(
                [minhash.buckets(words, multipliers) for words in sequences],
                pa.list_(pa.int64()),
            )
            yield batch.select(DOCUMENT_KEY).append_column(
                "digest", digests
            ).append_column("buckets", buckets)

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, text_hash int, digest binary, buckets array<bigint>",
    )


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return texts that share a bucket, with those ``buckets`` and the sum of their sizes as ``centrality``."""
    entries = representatives.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = stage(
        entries.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    members = lookup_join_materialized(
        entries, shared_buckets, ["bucket"], "inner", ["doc_id"]
    )
    return members.groupBy("doc_id").agg(
        collect_set("bucket").alias("buckets"), F.sum("size").alias("centrality")
    )


def _semi_join_on_doc_id(df: DataFrame, staged_df: DataFrame) -> DataFrame:
    return join_wide(df, staged_df.select("doc_id"), ["doc_id"], "left_semi")


def _hash_words(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    def hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "words": pa.array(_word_sequences(batch["text"])),
                }
            )

    hashed = texts.mapInArrow(hash_words, "doc_id bigint, words binary").distinct()
    return hashed.withColumn(
        "n_shingles", shiftright(length("words"), 2) - (minhash.shingle_words - 1)
    )


def _meets_threshold(part: Column, total: Column, minhash: OrderMinHash) -> Column:
    return part >= minhash.threshold * total - _ROUNDING


def _with_words(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Join ``words`` and ``partner_words`` onto staged pairs. A partner may appear in any number of pairs."""
    words = words.select("doc_id", "words")
    partner_words = _semi_join_on_doc_id(
        words, pairs.select(col("partner").alias("doc_id"))
    ).toDF("partner", "partner_words")
    with_words = _semi_join_on_doc_id(words, pairs).join(pairs.hint("merge"), "doc_id")
    return lookup_join_materialized(
        with_words, stage(partner_words), ["partner"], "inner", ["doc_id"]
    )


def _shingle_pairs(
    batch: pa.RecordBatch, minhash: OrderMinHash
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return zip(
        *(
            map(minhash.shingles, batch[side].to_pylist())
            for side in ("words", "partner_words")
        ),
        strict=True,
    )


def _verify_pairs(
    pairs: DataFrame, words: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return the (``doc_id``, ``partner``) pairs that meet the similarity threshold."""

    def align_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "words"):
            is_match = map(
                minhash.linked,
                batch["words"].to_pylist(),
                batch["partner_words"].to_pylist(),
            )
            yield batch.select(["doc_id", "partner"]).filter(
                pa.array(is_match, pa.bool_())
            )

    distinct_pairs = stage(pairs.select("doc_id", "partner").distinct())
    return _with_words(distinct_pairs, words).mapInArrow(
        align_pairs, "doc_id bigint, partner bigint"
    )


def _explode_buckets(members: DataFrame) -> DataFrame:
    return members.withColumn("bucket", explode("buckets")).drop("buckets")


def _pair_with_bucket_centres(
    members: DataFrame, words: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Pair each member with the most central text in each of its buckets, if their lengths allow a match."""
    entries = _explode_buckets(
        members.join(broadcast_if_small(words.select("doc_id", "n_shingles")), "doc_id")
    )
    centre_rank = struct(
        "centrality",
        col("doc_id").alias("partner"),
        col("n_shingles").alias("partner_shingles"),
    )
    centres = stage(
        entries.groupBy("bucket")
        .agg(F.max(centre_rank).alias("centre"))
        .select("bucket", "centre.*")
    )
    pairs = lookup_join_materialized(
        entries, centres.drop("centrality"), ["bucket"], "inner", ["doc_id"]
    )
    length_columns = "n_shingles", "partner_shingles"
    passes_length_filter = _meets_threshold(
        least(*length_columns), greatest(*length_columns), minhash
    )
    return pairs.filter((col("doc_id") != col("partner")) & passes_length_filter)


def _merge_classes(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup_join_materialized(
        df, roots.toDF("class_id", "root"), ["class_id"], "left", ["doc_id"]
    )
    return joined.withColumn("class_id", coalesce("root", "class_id")).drop("root")


def _unsettled(members: DataFrame) -> DataFrame:
    """Return texts in buckets that span several classes. Two-text buckets were resolved by the centre comparison."""
    entries = _explode_buckets(members)
    is_unresolved = (F.min("class_id") < F.max("class_id")) & (count("*") > 2)
    buckets = stage(
        entries.groupBy("bucket")
        .agg(is_unresolved.alias("open"))
        .filter("open")
        .select("bucket")
    )
    return (
        lookup_join_materialized(entries, buckets, ["bucket"], "inner", ["doc_id"])
        .select("doc_id", "class_id")
        .distinct()
    )


def _shared_shingles(words_with_class: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return texts that share enough shingles with other classes to match.

    ``ranked`` lists the shared shingles in descending order of frequency.
    """

    def extract_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "words"):
            labels = [
                minhash.labelled_shingles(words).view(np.int64)
                for words in batch["words"].to_pylist()
            ]
            yield batch.drop_columns("words").append_column(
                "shingles", pa.array(labels, pa.list_(pa.int64()))
            )

    doc_columns = "doc_id", "class_id", "n_shingles"
    schema = "doc_id bigint, class_id bigint, n_shingles int, shingles array<bigint>"
    shingle_arrays = words_with_class.select(*doc_columns, "words").mapInArrow(
        extract_shingles, schema
    )
    shingles = shingle_arrays.select(*doc_columns, explode("shingles").alias("shingle"))
    spans_classes = (F.min("class_id") < F.max("class_id")).alias("shared")
    frequencies = stage(
        shingles.groupBy("shingle")
        .agg(count("*").alias("uses"), spans_classes)
        .filter("shared")
    )
    shared = lookup_join_materialized(
        shingles, frequencies.drop("shared"), ["shingle"], "inner", ["doc_id"]
    )

    by_doc = shared.groupBy(*doc_columns).agg(
        sort_array(collect_set(struct("uses", "shingle")), False).alias("ranked")
    )
    candidates = by_doc.filter(
        _meets_threshold(size("ranked"), col("n_shingles"), minhash)
    )
    return candidates.withColumn("ranked", col("ranked.shingle"))


def _with_pivot_slack(
    shared_shingles: DataFrame, words: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Add ``class_size``, the class ``pivot``, and ``slack``, the count of shared shingles not aligned to the pivot.

    A text from another class can align at most ``slack`` more shingles with this text than with the pivot.
    """

    def compute_slack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "words"):
            slacks = []
            for (shingles, pivot), ranked in zip(
                _shingle_pairs(batch, minhash), batch["ranked"], strict=True
            ):
                shingles = shingles[
                    isin_sorted(
                        shingles, np.sort(ranked.values.to_numpy().view(np.uint64))
                    )
                ]
                slacks.append(
                    len(shingles) - lcs_length(shingles, pivot, len(shingles) // 2)
                )
            yield batch.select(columns).append_column(
                "slack", pa.array(slacks, pa.int32())
            )

    pivot_id = max_by("doc_id", struct(size("ranked"), "doc_id")).alias("partner")
    pivots = stage(
        shared_shingles.groupBy("class_id").agg(
            pivot_id, count("*").alias("class_size")
        )
    )
    pairs = lookup_join_materialized(
        shared_shingles, pivots, ["class_id"], "inner", ["doc_id"]
    )
    columns = pairs.columns
    schema = f"{pairs.schema.toDDL()}, slack int"
    return (
        _with_words(pairs, words)
        .mapInArrow(compute_slack, schema)
        .withColumnRenamed("partner", "pivot")
    )


def _rarest_shingles(shared_shingles: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return each text's prefix: the shingles that could be the rarest one shared with a match in another class.

    ``reach`` is an upper bound on that match's overlap, counting this shingle and the text's more frequent ones.
    """
    exploded = shared_shingles.select(
        "*", posexplode("ranked").alias("place", "shingle")
    ).drop("ranked")
    with_overlap_bound = exploded.withColumn("reach", col("place") + 1).drop("place")
    return with_overlap_bound.filter(
        _meets_threshold(col("reach"), col("n_shingles"), minhash)
    )


def _may_meet_threshold(minhash: OrderMinHash, *extra_bounds: Column) -> Column:
    max_overlap = least("reach", "other_reach", *extra_bounds)
    return _meets_threshold(
        max_overlap, greatest("n_shingles", "other_shingles"), minhash
    )


def _find_candidate_classes(prefixes: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Pair texts with larger classes that share a prefix shingle, grouping class members with equal slack."""
    class_rank = struct("class_size", "class_id")
    slack_groups = prefixes.groupBy(
        "shingle", class_rank.alias("standing"), "pivot", "slack"
    )
    slack_groups = stage(
        slack_groups.agg(
            F.max("reach").alias("other_reach"),
            F.min("n_shingles").alias("other_shingles"),
        )
    )
    max_ranks = stage(
        slack_groups.groupBy("shingle").agg(F.max("standing").alias("leading"))
    )
    entries = lookup_join_materialized(
        prefixes.drop("pivot", "slack"), max_ranks, ["shingle"], "inner", ["doc_id"]
    )
    candidates = lookup_join_materialized(
        entries.filter(class_rank < col("leading")),
        slack_groups,
        ["shingle"],
        "inner",
        ["doc_id"],
    )
    candidates = candidates.filter(
        (class_rank < col("standing")) & _may_meet_threshold(minhash)
    )
    return candidates.withColumn("other_class", col("standing.class_id")).drop(
        "class_size", "leading", "standing"
    )


def _compare_with_pivots(
    candidates: DataFrame, words: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Align each candidate with the pivot of its ``other_class``.

    Keeps candidates that match the pivot (``linked``) or whose ``n_matches`` does not rule out another member.
    """

    def align_with_pivots(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "words"):
            results = []
            for (shingles, pivot), slack in zip(
                _shingle_pairs(batch, minhash), batch["slack"].to_pylist(), strict=True
            ):
                cutoff = minhash.needed(len(shingles)) - slack
                results.append(
                    (
                        lcs_length(shingles, pivot, cutoff),
                        cutoff,
                        minhash.needed(len(shingles), len(pivot)),
                    )
                )
            n_matches, cutoff, n_required = np.array(results, np.int64).T
            pairs = {name: batch[name] for name in key_columns}
            yield pa.record_batch(
                pairs | {"n_matches": n_matches, "linked": n_matches >= n_required}
            ).filter(n_matches >= cutoff)

    key_columns = "doc_id", "class_id", "other_class"
    pivot_pairs = stage(
        candidates.groupBy(*key_columns, col("pivot").alias("partner")).agg(
            F.max("slack").alias("slack")
        )
    )
    schema = "doc_id bigint, class_id bigint, other_class bigint, n_matches bigint, linked boolean"
    return _with_words(pivot_pairs, words).mapInArrow(align_with_pivots, schema)


def _candidate_member_pairs(
    candidates: DataFrame,
    unresolved: DataFrame,
    prefixes: DataFrame,
    minhash: OrderMinHash,
) -> DataFrame:
    """Pair each ``unresolved`` text, as ``partner``, with the class members not pruned by the overlap bounds."""
    may_match = _may_meet_threshold(minhash, col("n_matches") + col("slack"))
    remaining = lookup_join_materialized(
        candidates,
        unresolved,
        ["doc_id", "class_id", "other_class"],
        "inner",
        ["shingle"],
    )
    remaining = remaining.filter(may_match).select(
        "shingle", "other_class", "slack", "n_matches", "doc_id", "reach", "n_shingles"
    )
    probes = remaining.toDF(
        "shingle",
        "class_id",
        "slack",
        "n_matches",
        "partner",
        "other_reach",
        "other_shingles",
    )
    return lookup_join_materialized(
        prefixes, stage(probes), ["shingle", "class_id", "slack"], "inner", ["doc_id"]
    ).filter(may_match)


def _links_between_classes(
    members: DataFrame, words: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return pairs of classes that contain matching texts (steps 3 and 4 in the module docstring)."""
    classes = broadcast_if_small(stage(_unsettled(members)))
    shared_shingles = stage(_shared_shingles(words.join(classes, "doc_id"), minhash))
    if shared_shingles.isEmpty():
        return create_empty_df(
            members.sparkSession, "class_id bigint, other_class bigint"
        )
    prefixes = stage(
        _rarest_shingles(_with_pivot_slack(shared_shingles, words, minhash), minhash)
    )
    candidates = _find_candidate_classes(prefixes, minhash)
    pivot_results = stage(_compare_with_pivots(candidates, words, minhash))

    pair_key = ["class_id", "other_class"]
    class_results = stage(
        pivot_results.groupBy(*pair_key).agg(bool_or("linked").alias("linked"))
    )
    edges, unresolved_pairs = (
        class_results.filter(col("linked") == value).select(*pair_key)
        for value in (True, False)
    )
    if unresolved_pairs.isEmpty():
        return edges
    unresolved = stage(
        lookup_join_materialized(
            pivot_results.drop("linked"),
            unresolved_pairs,
            pair_key,
            "inner",
            ["doc_id"],
        )
    )
    member_matches = _verify_pairs(
        _candidate_member_pairs(candidates, unresolved, prefixes, minhash),
        words,
        minhash,
    )
    member_edges = member_matches.join(classes, "doc_id").join(
        classes.toDF("partner", "other_class"), "partner"
    )
    return edges.union(member_edges.select(*pair_key))


def near_duplicate_classes(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``class_id`` (the lowest id in its class) and ``is_duplicate``.

    Texts are compared in full, regardless of length. Texts shorter than a shingle match only if their words are
    equal, and texts without words only if they are identical. Null text is treated as empty. Rows with the same id
    share a class. A row with a null id takes the class of a text with the same words, or has no class if there is
    none. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_texts(docs)
    sketches = stage(_compute_sketches(texts, minhash))
    groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("size")
    )
    duplicate_groups = stage(groups.filter(col("size") > 1).drop("size"))
    assignments = lookup_join_materialized(
        sketches, duplicate_groups, ["digest"], "left", ["doc_id"]
    )
    assignments = assignments.withColumn("class_id", coalesce("original", "doc_id"))

    members = stage(
        _bucket_members(assignments.filter(col("doc_id") == col("class_id")))
    )
    words = stage(_hash_words(_semi_join_on_doc_id(texts, members), minhash))
    centre_roots = find_component_roots(
        _verify_pairs(
            _pair_with_bucket_centres(members, words, minhash), words, minhash
        )
    )
    members_with_class = _merge_classes(
        members.withColumn("class_id", col("doc_id")), centre_roots
    )
    cross_class_roots = find_component_roots(
        _links_between_classes(members_with_class, words, minhash)
    )

    assignments = _merge_classes(
        _merge_classes(assignments, centre_roots), cross_class_roots
    )
    is_duplicate = ~col("doc_id").eqNullSafe(col("class_id"))
    return assignments.select(
        *DOCUMENT_KEY, "class_id", is_duplicate.alias("is_duplicate")
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the document with the lowest id in each class, preserving all columns and deduplicating repeated rows."""
    doc_counts = stage(
        near_duplicate_classes(docs, minhash)
        .groupBy(*DOCUMENT_KEY, "is_duplicate")
        .count()
    )
    is_duplicate = col("is_duplicate")
    is_repeated = col("count") > 1
    repeated_rows = join_document_results(
        docs,
        doc_counts.filter(is_repeated & ~is_duplicate).select(*DOCUMENT_KEY),
        "left_semi",
    )
    deduplicated = first_row_per_key(
        repeated_rows, ["document", "row.text"], [to_json("row")]
    ).select("row.*")
    return exclude_documents(docs, doc_counts.filter(is_duplicate | is_repeated)).union(
        deduplicated
    )
