"""Near-duplicate document detection using HyperMinHash and LSH over word shingles.

1. Sketch every text and keep one representative document per distinct shingle set.
2. Bucket documents by LSH band. Each bucket's most central member is its leader, and buckets with
   the same leader form a candidate group. Every candidate pair falls within a group.
3. Split each group into bounded-size cells, replicating the leader to each. Within a cell, prune
   pairs by sketch and verify the rest on the full sets, skipping pairs that are already connected.
4. Compare unmatched members (not connected to their leader) with the rest of the group, unless
   their unique shingles rule out any match there.

A very large group of near-duplicates therefore costs about one comparison per member, a very large
group of pages sharing only boilerplate needs no cross-cell comparisons, and candidate pairs are
never materialized.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    floor,
    greatest,
    inline,
    length,
    lit,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from ringledger.files import Folder
from ringledger.llm import hyperminhash
from ringledger.llm.arrays import (
    strings_to_buffers,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    splitmix64,
    rebatch_by_text_size,
)
from ringledger.llm.frames import (
    hash_bucket,
    apply_per_group,
    stage,
    select_id_and_text,
    with_connected_component,
)
from ringledger.operators.joins import join_group_summary, union_by_name
from ringledger.runtime import create_scratch_folder

# False negative rate of LSH banding, or of the sketch estimate, for a pair exactly at the threshold.
MISS_RATE = 1e-5

# Approximate maximum number of shingles per cell, regardless of document count.
_CELL_SHINGLES = 500_000
_SLICE_BYTES = 2**21


def near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.8, cell_size: int = 256
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``kept`` (whether the row has that id). Text is split on ASCII whitespace and
    only A-Z is lowercased. A text shorter than ``shingle_size`` words is a single shingle. Null or
    blank text has no shingles and matches nothing. Rows with a null id are dropped, duplicate rows
    each produce an output row, and other columns are ignored.
    """
    if shingle_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Need a shingle of at least one word and a threshold in (0, 1]."
        )
    scratch = create_scratch_folder(docs.sparkSession)
    texts = select_id_and_text(docs)
    sketches = stage(
        sketch_documents(texts, shingle_size, threshold).drop("registers"), scratch
    )
    exact_groups = stage(_group_identical_sets(sketches))
    memberships = stage(
        _collect_group_memberships(
            _build_candidate_groups(_deduplicate_sketches(sketches), scratch), cell_size
        ),
        scratch,
    )
    members = (
        texts.join(memberships, "doc_id", "left_semi")
        .distinct()
        .join(memberships, "doc_id")
    )
    edges = stage(
        _find_similarity_edges(
            _with_shingle_sets(members, shingle_size), threshold, cell_size, scratch
        )
    )
    scratch.discard()
    is_kept = (col("doc_id") == col("component_id")).alias("kept")
    clustered = with_connected_component(exact_groups, "first", edges)
    return clustered.select("doc_id", "n_shingles", "component_id", is_kept)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, unchanged and deduplicated by ``doc_id``."""
    kept_ids = near_duplicates(docs, **options).filter("kept").select("doc_id")
    kept_docs = docs.select("doc_id", struct("*").alias("row")).join(
        kept_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return (
        kept_docs.withColumn("copy", row_number)
        .filter(col("copy") == 1)
        .select("row.*")
    )


def sketch_documents(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Compute ``n_shingles``, shingle set ``digest``, ``registers`` and ``bands`` per ``doc_id``."""
    band_width = hyperminhash.choose_band_width(threshold, MISS_RATE)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            shingle_sets = build_shingle_sets(batch["text"], shingle_size)
            registers = hyperminhash.build_sketches(shingle_sets)
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
                ],
                "registers": [row.tobytes() for row in registers],
                "bands": list(hyperminhash.compute_band_keys(registers, band_width)),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, n_shingles long, digest binary, registers binary, bands array<long>"
    return select_id_and_text(docs).mapInArrow(sketch_batches, schema)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    doc_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    encoded = (
        tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    )
    vocab_hashes = map(
        xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(vocab_hashes, np.uint64)[encoded.indices.to_numpy()]

    shingles = word_hashes.copy()
    for shift in range(1, shingle_size):
        extended = splitmix64(shingles[:-shift]) + word_hashes[shift:]
        np.copyto(
            shingles[:-shift],
            extended,
            where=doc_indices[:-shift] == doc_indices[shift:],
        )
    n_words = np.bincount(doc_indices, minlength=len(texts))
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    sorted_hashes = (
        np.sort(shingles[start : start + n])
        for start, n in zip(lengths_to_offsets(n_words), n_shingles)
    )
    return [hashes[is_run_start(hashes)] for hashes in sorted_hashes]


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Map each document to ``first``, the smallest id with the same set. Empty sets never match."""
    empty_set_key = when(col("n_shingles") == 0, col("doc_id")).alias("alone")
    digests = sketches.select("doc_id", "n_shingles", "digest", empty_set_key)
    representatives = digests.groupBy("digest", "alone").agg(
        F.min("doc_id").alias("first")
    )
    return join_group_summary(digests, representatives, ["digest", "alone"]).select(
        "doc_id", "n_shingles", "first"
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Keep one sketch per distinct non-empty shingle set, with its smallest ``doc_id``."""
    sketch_aggs = (first(name).alias(name) for name in ("n_shingles", "bands"))
    by_digest = sketches.filter(col("n_shingles") > 0).groupBy("digest")
    return by_digest.agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)


def _build_candidate_groups(sketches: DataFrame, scratch: Folder) -> DataFrame:
    """Return one row per (``leader``, ``doc_id``) for documents that share an LSH bucket.

    A bucket's leader is the member with the most collisions across all buckets. In a group of
    near-duplicates this is the most central text, so it leads nearly all of the group's buckets.
    """
    entries = sketches.select("doc_id", "n_shingles", explode("bands").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").count().filter(col("count") > 1)
    n_collisions = F.sum("count").over(Window.partitionBy("doc_id"))
    candidates = stage(
        join_group_summary(entries, bucket_sizes, ["bucket"]).withColumn(
            "mates", n_collisions
        ),
        scratch,
    )
    leader = min_by("doc_id", struct(-col("mates"), "doc_id")).alias("leader")
    with_leader = join_group_summary(
        candidates, candidates.groupBy("bucket").agg(leader), ["bucket"]
    )
    return stage(
        with_leader.select("leader", "doc_id", "n_shingles").distinct(), scratch
    )


def _required_cell_count(cell_size: int) -> Column:
    load = greatest(F.count("*") / cell_size, F.sum("n_shingles") / _CELL_SHINGLES)
    return ceil(load).cast("int")


def _index_range(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _collect_group_memberships(
    candidate_groups: DataFrame, cell_size: int
) -> DataFrame:
    """Collect the ``leader`` and ``n_cells`` of each document's candidate groups into one row."""
    cell_counts = candidate_groups.groupBy("leader").agg(
        _required_cell_count(cell_size).alias("n_cells")
    )
    memberships = collect_set(struct("leader", "n_cells")).alias("seats")
    return (
        join_group_summary(candidate_groups, cell_counts, ["leader"])
        .groupBy("doc_id")
        .agg(memberships)
    )


def _with_shingle_sets(members: DataFrame, shingle_size: int) -> DataFrame:
    """Replace ``text`` with ``registers`` and ``shingles``, and explode the group memberships."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            shingle_sets = build_shingle_sets(batch["text"], shingle_size)
            batch = batch.drop_columns("text")
            for name, rows in {
                "registers": hyperminhash.build_sketches(shingle_sets),
                "shingles": shingle_sets,
            }.items():
                batch = batch.append_column(
                    name, pa.array([row.tobytes() for row in rows])
                )
            yield batch

    binary_columns = dict.fromkeys(["registers", "shingles"], lit(None).cast("binary"))
    schema = members.drop("text").withColumns(binary_columns).schema
    n_shingles = (length("shingles") / 8).cast("long").alias("n_shingles")
    shingled = members.mapInArrow(shingle_batches, schema).filter(
        length("shingles") > 0
    )
    return shingled.select(
        "doc_id", "registers", "shingles", n_shingles, inline("seats")
    )


def _find_similarity_edges(
    members: DataFrame, threshold: float, cell_size: int, scratch: Folder
) -> DataFrame:
    """Return enough ``(doc_id, root)`` edges to connect all similar members of each group."""
    is_leader = col("doc_id") == col("leader")
    hashed_cell = array(hash_bucket("doc_id", "n_cells"))
    cell = explode(when(is_leader, _index_range("n_cells")).otherwise(hashed_cell))
    initial_state = {
        "root": col("doc_id"),
        "is_probe": lit(True),
        "is_stray": ~is_leader,
    }
    first_pass = _merge_components(
        members.withColumn("cell", cell).withColumns(initial_state), threshold
    )
    is_multi_cell = col("n_cells") > 1
    second_pass_columns = {
        name: when(is_multi_cell, col(name)) for name in ("registers", "shingles")
    }
    first_pass = stage(first_pass.withColumns(second_pass_columns), scratch)

    unresolved_leaders = first_pass.filter(is_multi_cell & col("is_stray")).select(
        "leader"
    )
    results = [first_pass]
    if not unresolved_leaders.isEmpty():
        unresolved_groups = first_pass.join(
            stage(unresolved_leaders.distinct(), scratch), "leader", "left_semi"
        )
        results.append(
            _merge_components(
                _visits(unresolved_groups, threshold, cell_size, scratch),
                threshold,
                "party",
            )
        )
    return (
        union_by_name(*results)
        .select("doc_id", "root")
        .filter(col("doc_id") != col("root"))
    )


def _visits(
    crowds: DataFrame, threshold: float, cell_size: int, scratch: Folder
) -> DataFrame:
    """Replicate members of the unresolved groups (``crowds``) for a block nested-loop comparison.

    Each block of unmatched members (``party``) is paired with each block of their possible
    matches (``cell``).
    """
    crowds = crowds.withColumn("member", xxhash64("doc_id", "shingles"))
    bounds = stage(_compute_match_size_bounds(crowds, threshold), scratch)
    probes = stage(_filter_by_size_bounds(bounds.filter("is_stray"), bounds), scratch)
    candidates = stage(_filter_by_size_bounds(bounds, probes), scratch)

    def count_blocks(side: DataFrame, output_col: str) -> DataFrame:
        return side.groupBy("leader").agg(
            _required_cell_count(cell_size).alias(output_col)
        )

    block_counts = stage(
        count_blocks(candidates, "n_cells").join(
            count_blocks(probes, "n_parties"), "leader"
        ),
        scratch,
    )

    def assign_blocks(side: DataFrame, **columns: Column) -> DataFrame:
        selected = crowds.drop("n_cells").join(side, ["leader", "member"], "left_semi")
        return selected.join(block_counts, "leader").withColumns(columns)

    candidate_block, probe_block = (
        hash_bucket("member", count) for count in ("n_cells", "n_parties")
    )
    all_candidate_blocks, all_probe_blocks = (
        explode(_index_range(count)) for count in ("n_cells", "n_parties")
    )
    return union_by_name(
        assign_blocks(
            candidates,
            cell=candidate_block,
            party=all_probe_blocks,
            is_probe=lit(False),
        ),
        assign_blocks(
            probes, cell=all_candidate_blocks, party=probe_block, is_probe=lit(True)
        ),
    )


def _compute_match_size_bounds(crowds: DataFrame, threshold: float) -> DataFrame:
    """Compute ``reach``, the maximum shingle count of a match, for each non-leader member.

    Sets of ``m`` and ``n`` shingles are similar if ``m + n <= overlap * (1 + 1 / threshold)``, and
    a shingle unique to one member of a group never counts toward the overlap. The leader's
    shingles are known to be shared, so they aren't shuffled.
    """
    schema = "leader long, member long, shingle long"
    extra_shingles = apply_per_group(
        crowds.groupBy("leader", "cell"), schema, _shingles_not_in_leader
    )
    shingle_counts = extra_shingles.groupBy("leader", "shingle").agg(
        F.min("member").alias("member"), F.count("*").alias("n_owners")
    )
    unique_counts = (
        shingle_counts.filter(col("n_owners") == 1).groupBy("leader", "member").count()
    )
    n_shared = col("n_shingles") - coalesce("count", lit(0))
    # The tolerance prevents rounding error from pruning a pair exactly at the threshold.
    max_match_size = floor(n_shared * (1 + 1 / threshold) * (1 + 1e-6)) - col(
        "n_shingles"
    )
    non_leaders = crowds.filter(col("doc_id") != col("leader"))
    joined = non_leaders.join(unique_counts, ["leader", "member"], "left")
    return joined.select(
        "leader", "member", "is_stray", "n_shingles", max_match_size.alias("reach")
    )


def _shingles_not_in_leader(cell: pa.Table) -> pa.Table:
    """Return one row per member and shingle, excluding shingles in the leader's set."""
    cell_sets = _CellSets(cell)
    row_indices = np.repeat(np.arange(len(cell)), cell_sets.sizes)
    is_leader = cell["doc_id"].to_numpy() == cell["leader"].to_numpy()
    is_extra = ~np.isin(cell_sets.shingles, cell_sets.shingles[is_leader[row_indices]])
    extra_rows = cell.select(["leader", "member"]).take(row_indices[is_extra])
    return extra_rows.append_column(
        "shingle", pa.array(cell_sets.shingles[is_extra].view(np.int64))
    )


def _filter_by_size_bounds(left: DataFrame, right: DataFrame) -> DataFrame:
    """Keep ``left`` rows that have a ``right`` row where each is within the other's size bound.

    The window runs over the distinct sizes in a group rather than over its members.
    """
    right_bounds = right.select("leader", col("n_shingles").alias("size"), "reach")
    sizes = union_by_name(
        right_bounds, left.select("leader", col("reach").alias("size"))
    )
    bounds_by_size = sizes.groupBy("leader", "size").agg(F.max("reach").alias("reach"))
    running_max = F.max("reach").over(Window.partitionBy("leader").orderBy("size"))
    max_bounds = bounds_by_size.select("leader", "size", running_max).toDF(
        "leader", "reach", "furthest"
    )
    joined = join_group_summary(left, max_bounds, ["leader", "reach"])
    return joined.filter(col("n_shingles") <= col("furthest")).drop("furthest")


def _merge_components(rows: DataFrame, threshold: float, *extra_keys: str) -> DataFrame:
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    return apply_per_group(
        rows.groupBy("leader", "cell", *extra_keys),
        rows.schema,
        _merge_cell_components,
        exact_threshold,
    )


def _merge_cell_components(threshold: Fraction, cell: pa.Table) -> pa.Table:
    """Compare each probe with members of other components and merge the components that match.

    In the result, ``root`` is the smallest root a member is connected to, and ``is_stray`` flags
    members that are still not connected to the leader. The leader is the first probe.
    """
    cell = cell.sort_by("is_stray")
    cell_sets = _CellSets(cell)
    roots = cell["root"].to_numpy().copy()
    is_pending = np.ones(len(cell), bool)
    for probe in np.flatnonzero(cell["is_probe"].to_numpy()):
        is_pending[probe] = False
        candidates = np.flatnonzero(is_pending & (roots != roots[probe]))
        if len(candidates) and len(
            matches := cell_sets.similar(probe, candidates, threshold)
        ):
            merged_roots = np.append(roots[matches], roots[probe])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    is_unmatched = ~np.isin(roots, roots[~cell["is_stray"].to_numpy()])
    cell = cell.drop_columns(["root", "is_stray"]).append_column(
        "root", pa.array(roots)
    )
    return cell.append_column("is_stray", pa.array(is_unmatched))


class _CellSets:
    """NumPy views of the sketches and full shingle sets of one cell's members."""

    def __init__(self, cell: pa.Table):
        registers, _ = strings_to_buffers(cell["registers"].combine_chunks())
        shingles, offsets = strings_to_buffers(cell["shingles"].combine_chunks())
        self.registers = registers.view("<u2").reshape(len(cell), -1)
        self.shingles = shingles.view(np.uint64)
        self.offsets = offsets // 8
        self.sizes = np.diff(self.offsets)

    def similar(
        self, probe: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the candidates similar to ``probe``: prune by sketch, then check exact Jaccard."""
        estimate, n_filled = hyperminhash.estimate_jaccard(
            self.registers[probe],
            self.sizes[probe],
            self.registers[candidates],
            self.sizes[candidates],
        )
        candidates = candidates[
            estimate + hyperminhash.hoeffding_margin(n_filled, MISS_RATE)
            >= float(threshold)
        ]
        probe_shingles = self.shingles[self.offsets[probe] : self.offsets[probe + 1]]
        candidate_shingles = self.shingles[
            concat_ranges(self.offsets[candidates], self.sizes[candidates])
        ]
        is_common = (
            probe_shingles.take(
                np.searchsorted(probe_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        intersection = np.diff(
            lengths_to_offsets(is_common)[lengths_to_offsets(self.sizes[candidates])]
        )
        union = len(probe_shingles) + self.sizes[candidates] - intersection
        return candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]
