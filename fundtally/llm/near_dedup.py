"""Near-duplicate detection using LSH banding of DartMinHash signatures and exact verification of candidates.

Two texts are linked only if the weighted Jaccard similarity of their word shingles, weighted by frequency, meets
the threshold. Duplicate classes are the connected components of these edges. No match within a bucket is missed,
regardless of bucket size, and the bucket's pairs are never enumerated:

1. Identical texts collapse into one node, keyed by a 64-bit hash. Expect about one collision in six billion texts.
2. Large buckets are pruned of texts with too many unique shingles to match any other member.
3. Each bucket's texts are compared with its hub, the most representative member. This links most near duplicates
   in linear time.
4. Only texts that still share a bucket with another class are compared with that class. In large buckets, such as
   pages from one template, they must also share one of their rarest shingles, as every similar pair does
   (prefix filtering).

Comparisons run in tiles of bounded size, each of which emits only a spanning forest of its matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundtally.llm.arrays import (
    list_array,
    rebatch,
    splitmix64,
    run_bounds,
    struct_array,
    rebatch_by_key,
)
from fundtally.llm.corpus import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    select_distinct_documents,
    doc_sort_key,
    clean_text,
)
from fundtally.llm.darts import compute_signatures
from fundtally.llm.shingles import Shingles, count_overlaps
from fundtally.llm.tasks import Workspace, make_text_udf
from fundtally.operators.components import connected_components
from fundtally.operators.keyed import attach, first_per_key, inner_join
from fundtally.session import materialize

_ROUNDING = 1e-9
_LINKS_PER_TASK = 1_000_000
_SIEVE_WORDS = 1 << 20


@dataclass(frozen=True)
class NearDedupConfig:
    """Near-duplicate detection settings. The default bands miss 1 in 20,000 pairs exactly at the threshold.

    The last three fields only affect performance: `crowd` is the size above which a bucket counts as large, and
    `tile_texts` and `tile_shingles` are approximate limits for each side of a tile.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_size: int = 5
    crowd: int = 8
    tile_texts: int = 256
    tile_shingles: int = 250_000


def _node_id() -> Column:
    return F.xxhash64(clean_text()).alias("node")


def _compute_lsh_buckets(documents: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Assign each row an id, the `size` of its shingle multiset, and its LSH `buckets`, one per band."""

    def hash_bands(texts: pa.Array) -> pa.Array:
        shingles = Shingles(texts, rule.shingle_words)
        minhashes = compute_signatures(
            *shingles.weighted(), len(texts), rule.bands * rule.band_size
        )
        buckets = (
            splitmix64(minhashes).reshape(-1, rule.band_size).sum(axis=1).view(np.int64)
        )
        return struct_array(
            size=shingles.sizes,
            buckets=list_array(buckets, rule.bands * np.arange(len(texts) + 1)),
        )

    signature = make_text_udf(
        hash_bands, "size long, buckets array<long>", row_cost=4_096
    )(clean_text())
    signatures = documents.select(
        *doc_key_columns(), _node_id(), signature.alias("signature")
    )
    return signatures.select(
        F.monotonically_increasing_id().alias("row"),
        *DOC_KEY_COLUMNS,
        "node",
        "signature.*",
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's member count and smallest member size."""
    members = nodes.filter("size > 0").select(
        "node", "size", F.explode("buckets").alias("bucket")
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("size").alias("smallest")
    )
    return inner_join(members, bucket_stats.filter("members > 1"), ["bucket"])


def _get_member_texts(members: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the text of each node that belongs to a shared bucket.

    Most nodes do not, so a broadcast bitmap of the members, bounded in size, filters them out before the shuffle.
    """
    word_index = F.pmod(F.shiftright("node", 6), _SIEVE_WORDS)
    bit_mask = F.expr("shiftleft(1L, int(node & 63))")
    bitmap = members.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    is_bit_set = (word_index == F.col("word")) & (
        F.col("bits").bitwiseAND(bit_mask) != 0
    )
    prefiltered = documents.select(_node_id(), clean_text()).join(
        F.broadcast(bitmap), is_bit_set, "left_semi"
    )
    return prefiltered.dropDuplicates(["node"]).join(members, "node", "left_semi")


def _explode_shingles(
    members: DataFrame, texts: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Return one (`node`, `unit`) row per shingle occurrence of each member; repeated shingles get distinct units."""

    def list_shingles(chunk: pa.Array) -> pa.Array:
        shingles = Shingles(chunk, rule.shingle_words)
        return list_array(shingles.units(), shingles.bounds)

    member_texts = texts.join(members, "node", "left_semi")
    return member_texts.select(
        "node",
        F.explode(make_text_udf(list_shingles, "array<long>")("text")).alias("unit"),
    )


def _prune_large_buckets(
    members: DataFrame, texts: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Drop members of large buckets that cannot reach the threshold, and add `oddity`, the unique-shingle fraction."""
    is_large = F.col("members") > rule.crowd
    shingles = _explode_shingles(members.filter(is_large), texts, rule)
    doc_frequencies = shingles.groupBy("unit").agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    unique_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("unshared"))
    )

    size = F.col("size")
    num_unique = F.when(is_large, F.coalesce("unshared", F.lit(0))).otherwise(0)
    min_match_size = F.greatest("smallest", rule.threshold * size)
    min_overlap = (size + min_match_size) * (
        rule.threshold / (1 + rule.threshold) - _ROUNDING
    )
    candidates = attach(members, unique_counts, ["node"]).filter(
        size - num_unique >= min_overlap
    )
    return candidates.select(
        "bucket", "node", "size", (num_unique / size).alias("oddity")
    )


def _compute_spanning_edges(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    node_ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst, roots = (
        endpoints[: len(src)],
        endpoints[len(src) :],
        np.arange(len(node_ids)),
    )
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return np.array([node_ids, node_ids[roots]])[:, roots != np.arange(len(node_ids))]


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], rule: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    for rows in rebatch_by_key(batches, "tile", "text", 1 << 20):
        shingles = Shingles(rows["text"], rule.shingle_words)
        units = shingles.units()
        labels = rows["label"].to_numpy()
        on_right = np.asarray(rows["on_right"])
        edges = [np.empty((2, 0), np.int64)]
        for start, end in pairwise(run_bounds(rows["tile"].to_numpy()).tolist()):
            right_start = end - int(on_right[start:end].sum())
            bounds = shingles.bounds[start : end + 1]
            intersection = count_overlaps(
                units[bounds[0] : bounds[-1]], bounds - bounds[0], right_start - start
            )
            union = (
                shingles.sizes[start:right_start, None]
                + shingles.sizes[right_start:end]
                - intersection
            )
            left, right = np.nonzero(
                intersection >= (rule.threshold - _ROUNDING) * union
            )
            if len(left):
                edges.append(
                    _compute_spanning_edges(
                        labels[start + left], labels[right_start + right]
                    )
                )
        yield pa.record_batch(list(np.hstack(edges)), names=["node", "parent"])


def _verify(contests: DataFrame, texts: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Return edges connecting the labels of similar left and right nodes within each comparison block (`contest`)."""
    load = F.greatest(F.col("size") / rule.tile_shingles, F.lit(1 / rule.tile_texts))
    # Integer sums are order-independent, so a retried task produces the same slices.
    load, on_right = F.floor(F.least(load, F.lit(1)) * 1e6), F.col("on_right")
    sides = {"lefts": ~on_right, "rights": on_right}
    slice_counts = [
        F.ceil(F.sum(F.when(side, load)) / 1e6).alias(name)
        for name, side in sides.items()
    ]
    sliced = inner_join(
        contests, contests.groupBy("contest").agg(*slice_counts).dropna(), ["contest"]
    )

    slice_id = F.pmod(
        F.xxhash64("node"), F.when(on_right, F.col("rights")).otherwise(F.col("lefts"))
    )
    opposite_slices = F.sequence(
        F.lit(0), F.when(on_right, F.col("lefts")).otherwise(F.col("rights")) - 1
    )
    sliced = sliced.select(
        "contest",
        "node",
        "label",
        "on_right",
        slice_id.alias("own"),
        F.explode(opposite_slices).alias("facing"),
    )
    tile_id = F.when(on_right, F.xxhash64("contest", "facing", "own")).otherwise(
        F.xxhash64("contest", "own", "facing")
    )
    tile_members = sliced.select(
        "node", "label", "on_right", tile_id.alias("tile")
    ).join(texts, "node")
    tiles = (
        tile_members.drop("node")
        .repartition("tile")
        .sortWithinPartitions("tile", "on_right")
    )
    return tiles.mapInArrow(
        partial(_compare_tiles, rule=rule), "node long, parent long"
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch(batches, _LINKS_PER_TASK):
        src, dst = (column.to_numpy() for column in edges.columns)
        yield pa.record_batch(
            list(_compute_spanning_edges(src, dst)), names=["node", "parent"]
        )


def _find_connected_components(edges: DataFrame, estimated_edges: int) -> DataFrame:
    """Compute connected components, first contracting the edges within each partition to save iterations."""
    partitioned_edges = edges.repartition(1 + estimated_edges // _LINKS_PER_TASK)
    return connected_components(
        partitioned_edges.mapInArrow(_contract_edges, "node long, parent long")
    )


def _group_fingerprint(*columns: str) -> Column:
    """Return an aggregate expression for an order-independent 128-bit fingerprint of a group's rows."""
    hashes = [
        F.bit_xor(F.xxhash64(*columns, F.lit(seed))).alias(f"half_{seed}")
        for seed in (0, 1)
    ]
    return F.struct(*hashes).alias("roll_call")


def _assign_hubs(members: DataFrame) -> DataFrame:
    """Add each bucket's most representative member as its `hub`, and deduplicate buckets with identical members."""
    buckets = members.groupBy("bucket").agg(
        F.min(F.struct("oddity", "size", "node"))["node"].alias("hub"),
        F.count("*").alias("members"),
        _group_fingerprint("node"),
    )
    distinct_buckets = first_per_key(
        buckets.filter("members > 1"), ["roll_call"], ["bucket"]
    ).drop("roll_call")
    return inner_join(members.drop("oddity"), distinct_buckets, ["bucket"])


def _build_hub_comparisons(members: DataFrame) -> DataFrame:
    """Build one comparison block per hub, with the hub on the left and the members of all its buckets on the right."""
    comparisons = members.select(
        F.col("hub").alias("contest"), "node", "size"
    ).distinct()
    return comparisons.withColumns(
        {"label": F.col("node"), "on_right": F.col("node") != F.col("contest")}
    )


def _attach_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's connected component as `label`, defaulting to the node id."""
    return (
        attach(rows, components, ["node"])
        .withColumn("label", F.coalesce("component", "node"))
        .drop("component")
    )


def _get_unresolved_members(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the non-hub members of buckets in which those members still span multiple classes."""
    non_hubs = _attach_component_labels(
        members.filter("node != hub and members > 2"), classes
    )
    mixed_buckets = (
        non_hubs.groupBy("bucket")
        .agg((F.min("label") != F.max("label")).alias("is_divided"))
        .filter("is_divided")
    )
    return inner_join(non_hubs, mixed_buckets, ["bucket"]).select(
        "bucket", "members", "node", "size", "label"
    )


def _group_by_rare_shingles(
    workspace: Workspace, members: DataFrame, texts: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Prefix filter: assign each text to a `group` for every shingle that could be the rarest it shares with a match.

    The overlap then consists only of that shingle and more frequent ones, whose count gives `reach`, an upper bound
    on the size of the match (Xiao et al., 2008). The smaller text of a pair is the leader (`leads`), which requires
    a reach of at least its own size.
    """
    shingles = workspace.table(_explode_shingles(members, texts, rule))
    shared_shingles = inner_join(
        shingles, shingles.groupBy("unit").count().filter("count > 1"), ["unit"]
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "unit")
    )
    size = F.col("size")
    max_match_size = F.col("reach")
    is_leader = F.col("leads")
    prefixes = workspace.narrow_table(
        shared_shingles.withColumn("most_in_common", max_overlap)
        .join(members.select("node", "size", "label").distinct(), "node")
        .withColumn(
            "reach",
            F.col("most_in_common") * (1 + 1 / rule.threshold + _ROUNDING) - size,
        )
        .filter(max_match_size >= rule.threshold * size)
        .select(
            F.col("unit").alias("group"),
            "node",
            size,
            "label",
            max_match_size,
            (max_match_size >= size).alias("leads"),
        )
    )
    size_bounds = (
        prefixes.filter(is_leader)
        .groupBy("group")
        .agg(F.min(size).alias("smallest"), F.max(max_match_size).alias("farthest"))
    )
    return inner_join(prefixes, size_bounds, ["group"]).filter(
        (max_match_size >= F.col("smallest")) & (size <= F.col("farthest"))
    )


def _build_candidate_groups(
    workspace: Workspace, unresolved: DataFrame, texts: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Build groups so that every similar pair in an unresolved bucket shares a group in which one is a leader."""
    columns = ["group", "node", "size", "label", "leads"]
    is_large = F.col("members") > rule.crowd
    groups = (
        unresolved.filter(~is_large)
        .withColumns({"group": F.col("bucket"), "leads": F.lit(True)})
        .select(columns)
    )
    if unresolved.filter(is_large).isEmpty():
        return groups
    return workspace.narrow_table(
        groups.union(
            _group_by_rare_shingles(
                workspace, unresolved.filter(is_large), texts, rule
            )[columns]
        )
    )


def _build_group_comparisons(groups: DataFrame) -> DataFrame:
    """Build comparison blocks of each group's leaders against its members, skipping pairs within its largest class.

    Groups with identical members are deduplicated, and single-class groups are dropped as already resolved.
    """
    class_counts = groups.groupBy("group", "label").agg(
        F.count("*").alias("count"), _group_fingerprint("node", "leads")
    )
    group_stats = class_counts.groupBy("group").agg(
        F.max(F.struct("count", "label"))["label"].alias("largest"),
        F.count("*").alias("classes"),
        _group_fingerprint("roll_call"),
    )
    distinct_groups = first_per_key(
        group_stats.filter("classes > 1"), ["roll_call"], ["group"]
    )

    def assign_to_block(condition: Column, block: int, on_right: bool) -> Column:
        assignment = F.struct(
            F.xxhash64("group", F.lit(block)).alias("contest"),
            F.lit(on_right).alias("on_right"),
        )
        return F.when(condition, assignment)

    is_leader = F.col("leads")
    in_largest_class = F.col("label") == F.col("largest")
    assignments = F.array(
        assign_to_block(is_leader & ~in_largest_class, block=0, on_right=False),
        assign_to_block(F.lit(True), block=0, on_right=True),
        assign_to_block(is_leader & in_largest_class, block=1, on_right=False),
        assign_to_block(~is_leader & ~in_largest_class, block=1, on_right=True),
    )
    return inner_join(groups, distinct_groups, ["group"]).select(
        "node", "size", "label", F.inline(F.array_compact(assignments))
    )


def near_duplicates(
    documents: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return DOC_KEY_COLUMNS, `class_id` (the smallest id in the duplicate class) and a `kept` flag for each row.

    Words are runs of letters and digits, compared case-insensitively. A text shorter than one shingle matches only
    texts with the same words, and a text without words matches only identical texts; null is treated as empty.
    Exactly one row per class is kept, even if that row is duplicated. `class_id` is null only if every id in the
    class is null. Long texts are not truncated, other columns are ignored, and empty input produces an empty result.
    """
    with Workspace(documents.sparkSession, "near-duplicates") as workspace:
        rows = workspace.table(_compute_lsh_buckets(documents, rule))
        members = workspace.narrow_table(
            _find_shared_buckets(first_per_key(rows, ["node"], ["row"]))
        )
        texts = workspace.table(_get_member_texts(members, documents))
        members = workspace.narrow_table(
            _assign_hubs(
                workspace.narrow_table(_prune_large_buckets(members, texts, rule))
            )
        )

        hub_comparisons = workspace.narrow_table(_build_hub_comparisons(members))
        classes = _find_connected_components(
            _verify(hub_comparisons, texts, rule), hub_comparisons.count()
        )
        groups = _build_candidate_groups(
            workspace,
            workspace.narrow_table(_get_unresolved_members(members, classes)),
            texts,
            rule,
        )
        group_comparisons = workspace.narrow_table(_build_group_comparisons(groups))
        classes = _find_connected_components(
            _verify(group_comparisons, texts, rule).union(classes),
            hub_comparisons.count() + group_comparisons.count(),
        )

        rows = workspace.narrow_table(
            _attach_component_labels(rows, classes).select(
                "row", *DOC_KEY_COLUMNS, "label"
            )
        )
        canonical_rows = rows.groupBy("label").agg(
            F.min(F.struct(doc_sort_key().alias("document"), "row")).alias("leader")
        )
        result = attach(rows, canonical_rows, ["label"]).select(
            *DOC_KEY_COLUMNS,
            F.col("leader.document.doc_id").alias("class_id"),
            F.expr("row = leader.row").alias("kept"),
        )
        return materialize(result)


def drop_near_duplicates(
    documents: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the rows that `near_duplicates` flags as `kept`, with all their original columns."""
    return select_distinct_documents(
        documents, near_duplicates(documents, rule).filter("kept")
    )
