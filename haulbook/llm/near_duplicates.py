"""Near-duplicate detection: similarity sketches, LSH banding, exact verification and connected components.

Documents with the same shingle set are collapsed into one node. Nodes that match in a band share a bucket, and
each is compared only with the bucket's most central node. This resolves a bucket of near duplicates of any size
with one comparison per member. A bucket that still spans several components may contain more edges, so its
nodes go through an exact prefix-filter join. Buckets are never capped or expanded into all pairs.
"""

from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    min_by,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh3_128_digest

from haulbook.llm.documents import (
    KEY_TYPE,
    limit_duplicates,
    select_keyed_texts,
    select_one_per_key,
)
from haulbook.llm.kernels.arrays import list_array, matrix_to_list_array
from haulbook.llm.kernels.shingles import (
    distinct_per_row,
    hash_text_shingles,
    shingle_set,
)
from haulbook.llm.kernels.sketches import compute_band_keys, compute_similarity_sketches
from haulbook.llm.prefix_filter import find_cross_component_pairs
from haulbook.llm.steps import checkpoint_step
from haulbook.llm.workers import Columns, map_slices
from haulbook.operators.components import contract_to_stars, with_component_root
from haulbook.operators.joins import semi_join, lookup_join


def group_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    bands: int = 40,
    band_size: int = 4,
) -> DataFrame:
    """Group documents that are linked, directly or transitively, by a Jaccard similarity of at least `threshold`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the group's lowest id), `kept` (whether
    the row has that id) and the row's `key`. Identical sets are matched by a 128-bit digest, and every other edge is
    verified on the actual words. With the default bands, a pair at exactly 0.75 is missed with probability below 1e-6.

    A text shorter than one shingle has a single shingle. A null text or one without words has none and matches
    nothing. Duplicate rows get the same result; rows with the same id but different texts are evaluated separately.
    `component_id` is null only if every id in the group is null. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or min(shingle_words, bands, band_size) < 1:
        raise ValueError(
            "threshold must lie above 0 and at most at 1, and the sizes must be at least 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    sketches = _compute_sketches(documents, shingle_words, bands, band_size)
    nodes = _deduplicate_shingle_sets(sketches)
    members = _find_shared_buckets(nodes)
    candidate_nodes = semi_join(nodes, members, "node").select("key", "node")
    texts = checkpoint_step(
        limit_duplicates(select_keyed_texts(documents), 1, "key")
        .join(candidate_nodes, "key")
        .drop("key")
    )
    verify_pairs = partial(
        _verify_candidate_pairs,
        texts=texts,
        width=shingle_words,
        threshold=exact_threshold,
    )

    edges = contract_to_stars(
        verify_pairs(_pair_with_bucket_centres(members, exact_threshold))
    )
    unresolved_sets = _hash_shingle_sets(
        texts.join(_find_unresolved_nodes(members, edges), "node"), shingle_words
    )
    extra_edges = checkpoint_step(
        verify_pairs(find_cross_component_pairs(unresolved_sets, exact_threshold))
    )
    return _assign_component_ids(
        sketches,
        nodes,
        (
            edges
            if extra_edges.isEmpty()
            else contract_to_stars(edges.unionByName(extra_edges))
        ),
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the lowest id in each group, with all its columns. Duplicate rows are kept once."""
    return select_one_per_key(
        documents,
        group_near_duplicates(documents, threshold, shingle_words).where("kept"),
    )


def _compute_sketches(
    documents: DataFrame, width: int, bands: int, band_size: int
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = distinct_per_row(*hash_text_shingles(batch["text"], width))
        return {
            "key": batch["key"],
            "size": np.diff(offsets),
            "digest": [
                xxh3_128_digest(row_shingles)
                for row_shingles in np.split(shingles, offsets[1:-1])
            ],
            "buckets": matrix_to_list_array(
                compute_band_keys(
                    compute_similarity_sketches(shingles, offsets, bands * band_size),
                    bands,
                )
            ),
        }

    sketches = map_slices(
        select_keyed_texts(documents),
        sketch_batch,
        f"key {KEY_TYPE}, size long, digest binary, buckets array<long>",
    )
    return checkpoint_step(sketches.withColumn("node", monotonically_increasing_id()))


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    first_node = min_by(struct("node", "key", "size", "buckets"), "node").alias("first")
    distinct_sets = (
        sketches.where(col("size") > 0)
        .groupBy("digest")
        .agg(first_node, F.min("key.doc_id").alias("lowest_id"))
    )
    return checkpoint_step(distinct_sets.select("digest", "lowest_id", "first.*"))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per node and bucket, for buckets with more than one member."""
    members = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("population"))
        .where(col("population") > 1)
    )
    return checkpoint_step(lookup_join(members, shared_buckets, "bucket", "inner"))


def _pair_with_bucket_centres(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each member with its bucket's centre: the node with the most collisions over all bands, so closest to the original."""
    collision_counts = members.groupBy("node", "size").agg(
        F.sum("population").alias("met"), collect_list("bucket").alias("own")
    )
    centre_candidates = collision_counts.select(
        explode("own").alias("bucket"), struct("met", "node", "size").alias("bid")
    )
    with_centres = lookup_join(
        members,
        centre_candidates.groupBy("bucket").agg(F.max("bid").alias("centre")),
        "bucket",
        "inner",
    )
    min_size = least("size", "centre.size")
    max_size = greatest("size", "centre.size")
    passes_size_filter = (
        min_size * threshold.denominator >= max_size * threshold.numerator
    )
    pairs = with_centres.where(passes_size_filter).select(
        "node", col("centre.node").alias("other")
    )
    return pairs.where(col("node") != col("other")).distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the (`node`, `other`) pairs whose exact Jaccard similarity meets `threshold`, as (`high`, `low`) edges."""

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        get_shingles = lru_cache(maxsize=4)(partial(shingle_set, width=width))

        def is_similar(text: str, other_text: str) -> bool:
            left = get_shingles(text)
            right = get_shingles(other_text)
            overlap = len(left & right)
            return overlap >= threshold * (len(left) + len(right) - overlap)

        edges = batch.filter(
            list(
                map(
                    is_similar,
                    batch["text"].to_pylist(),
                    batch["other_text"].to_pylist(),
                )
            )
        )
        endpoints = edges["node"].to_numpy(), edges["other"].to_numpy()
        return {"high": np.maximum(*endpoints), "low": np.minimum(*endpoints)}

    other_texts = texts.select(
        col("node").alias("other"), col("text").alias("other_text")
    )
    return map_slices(
        pairs.join(texts, "node").join(other_texts, "other"),
        verify_batch,
        "high long, low long",
    )


def _find_unresolved_nodes(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes, with their components, in buckets that contain an unverified cross-component pair."""
    with_components = with_component_root(
        members.where(col("population") > 2), "node", edges, "component"
    )
    buckets = with_components.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("mixed")
    )
    return (
        lookup_join(with_components, buckets.where("mixed"), "bucket", "left_semi")
        .select("node", "component")
        .distinct()
    )


def _hash_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = distinct_per_row(*hash_text_shingles(batch["text"], width))
        elements = list_array(shingles.view(np.int64), offsets)
        return {
            "node": batch["node"],
            "component": batch["component"],
            "size": np.diff(offsets),
            "elements": elements,
        }

    return checkpoint_step(
        map_slices(
            texts,
            hash_batch,
            "node long, component long, size long, elements array<long>",
        )
    )


def _assign_component_ids(
    sketches: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    with_components = with_component_root(
        nodes.select("digest", "node", "lowest_id"), "node", edges, "component"
    )
    component_labels = with_components.groupBy("component").agg(
        F.min("lowest_id").alias("name")
    )
    digest_labels = lookup_join(
        with_components, component_labels, "component", "inner"
    ).select("digest", "name")
    component_id = coalesce("name", "key.doc_id")
    return sketches.join(digest_labels, "digest", "left").select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("key.doc_id")).alias("kept"),
        "key",
    )
