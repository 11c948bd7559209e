"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, and index each set by a prefix of its rarest shingles.
2. Group sets that often co-occur in posting lists into a *family*, keyed by their longest list, and
   merge their index entries. Even for a huge cluster of near-duplicates, this reduces the posting
   lists to a few entries.
3. Probe the posting lists block by block for candidate pairs of families.
4. Split each family, in position order, into size-bounded blocks that are delta-encoded against a
   pivot set. For most block pairs, bounds prove that either none or all of their sets match. The
   rest are compared in tasks that derive each set's results from those of its pivot.
5. Compute connected components from the task output, which consists of match counts and a spanning
   forest rather than all matching pairs.

Shingle order and family assignment affect only performance, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from magnetide.llm.components import find_connected_components
from magnetide.llm.ordering import unique_column_name
from magnetide.llm.set_relations import (
    DeltaEncodedSets,
    min_overlap,
    prefix_length,
    probe_posting_lists,
    jaccard_slack,
)
from magnetide.llm.shingles import (
    build_frequency_sketch,
    select_rarest_tokens,
    iter_shingle_sets,
)
from magnetide.llm.words import lengths_to_offsets, iter_slices, sanitize_text
from magnetide.scratch import materialize, materialize_with_cleanup

# Fixed overhead per set, in shingles, added when computing a block's load.
SET_OVERHEAD = 512
# Candidates must co-occur in this many posting lists, which is rare by chance or from a shared line.
HITS = 4
FILTER_WORDS = 1 << 19
ROW_KEY = ["unnamed", "doc_id", "text_hash"]
MEMBER = ["family", "lot", "at_best", "set_id", "copies"]
# Two sets can match only if their `at_best` slacks sum to at least zero. They are guaranteed to
# match if they share a pivot and their `at_worst` slacks sum to at least zero. Blocks with the same
# family, pivot and bounds form a logical partition (`part`).
BLOCKS = """
    part struct<family: long, pivot: string, at_worst: long, at_best: long>,
    ids array<long>, copies array<long>, sets array<binary>
"""


def _row_key() -> Column:
    """Build a key that distinguishes rows sharing a doc_id. Keys sort by doc_id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitize_text("text")).alias("text_hash"),
    )


def _split_by_bloom_filter(
    rows: DataFrame, key: str, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `key` may be in `keys` and those whose key definitely is not.

    `keys` must have a single column. It is broadcast as a Bloom filter of at most `FILTER_WORDS`
    rows, so only the possible matches need to be shuffled.
    """
    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    word_index = F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS)).alias(word_col)
    bit_mask = F.expr(f"shiftleft(1L, int(shiftrightunsigned(xxhash64({key}), 58)))")
    bloom_filter = (
        keys.toDF(key).groupBy(word_index).agg(F.bit_or(bit_mask).alias(bits_col))
    )
    joined = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), word_col, "left"
    )
    might_contain = F.coalesce(bits_col, F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.where(might_contain).drop(word_col, bits_col), joined.where(
        ~might_contain
    ).drop(word_col, bits_col)


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join that matches documents with a Jaccard similarity of at least `min_percent` percent.

    Similarity is computed over shingles of `shingle_words` words. The other settings only affect
    performance:

    - `sketch_bits`: shingle frequencies are estimated with 2^`sketch_bits` counters. More counters
      distinguish rare shingles better in a large corpus.
    - `family_meetings`: a set is assigned to a family once it co-occurs with this many index entries
      of similar set size per shingle it contains. Beyond that, enumerating its candidate pairs would
      cost more than fetching the set.
    - `block_load`: the approximate number of shingles per block.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_bits: int = 22
    family_meetings: float = 0.5
    block_load: int = 1 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and min_percent must be from 1 to 100"
            )
        if not 1 <= self.sketch_bits <= 28 or self.block_load < 1:
            raise ValueError(
                "sketch_bits must be from 1 to 28, and block_load positive"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_shingles, component_id and n_links for each input row.

        component_id is the smallest doc_id in the row's connected component, and n_links is the
        number of other rows it matches directly. Text that is null or has no words has no shingles
        and no matches. Duplicate rows match like any other identical documents. Rows with a null
        doc_id can match but never supply the component_id. Empty input returns an empty result.
        """
        return materialize_with_cleanup(lambda: self._classes(docs), "classes").select(
            "row.doc_id",
            F.col("size").alias("n_shingles"),
            F.col("leader.doc_id").alias("component_id"),
            "n_links",
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one row per component, keeping the smallest doc_id and all its columns."""
        assignments = materialize_with_cleanup(lambda: self._classes(docs), "classes")
        representatives = (
            assignments.groupBy("leader")
            .count()
            .where(F.col("count") > 1)
            .select("leader")
        )
        representatives = materialize(representatives, "leaders")
        key_col = unique_column_name(docs, "row")
        matched_keys = (
            assignments.where(F.col("n_links") > 0).select("row").union(representatives)
        )
        candidate_docs, unique_docs = _split_by_bloom_filter(
            docs.withColumn(key_col, _row_key()), key_col, matched_keys
        )
        keys_to_drop = assignments.where(F.col("row") != F.col("leader")).select(
            F.col("row").alias(key_col)
        )
        deduplicated = candidate_docs.join(
            keys_to_drop, key_col, "left_anti"
        ).dropDuplicates([key_col])
        return unique_docs.drop(key_col).union(deduplicated.drop(key_col))

    def _classes(self, docs: DataFrame) -> DataFrame:
        """Return each `row` with its set `size`, `n_links` and component representative (`leader`)."""
        texts = docs.select(
            _row_key().alias("row"), sanitize_text("text").alias("text")
        )
        profiles = materialize(self._profiles(texts), "prefixes")
        id_cols = "set_id", "row"
        sets = (
            profiles.where(F.col("size") > 0)
            .groupBy("fingerprint", "size")
            .agg(
                F.count("*").alias("copies"),
                *(F.min(name).alias(name) for name in id_cols),
            )
        )
        sets = materialize(sets, "sets")
        duplicate_sets = sets.where(F.col("copies") > 1)
        possible_duplicates, unique_profiles = _split_by_bloom_filter(
            profiles, "fingerprint", duplicate_sets.select("fingerprint")
        )
        deduplicated_profiles = possible_duplicates.join(
            sets, "set_id", "left_semi"
        ).unionByName(unique_profiles)
        entries = _shared_index_entries(deduplicated_profiles)
        families = materialize(self._families(entries), "families")
        family_pairs = materialize(
            self._family_pairs(entries, families), "family-pairs"
        )
        members = materialize(
            self._members(sets, entries, families, family_pairs), "lots"
        )
        blocks = materialize(self._blocks(texts, members), "blocks")
        partition_pairs = materialize(
            _candidate_partition_pairs(blocks, family_pairs), "part-pairs"
        )
        verified_edges = self._compare(
            blocks, _block_pairs(blocks, partition_pairs.where(~F.col("certain")))
        )
        edges = materialize(
            verified_edges.union(
                _summarize_fully_linked_pairs(blocks, partition_pairs.where("certain"))
            ),
            "answers",
        )

        roots = find_connected_components(edges.select("set_id", "other")).toDF(
            "set_id", "root"
        )
        match_counts = edges.groupBy("set_id").agg(F.sum("links").alias("links"))
        set_components = (
            sets.join(roots, "set_id", "left")
            .join(match_counts, "set_id", "left")
            .select(
                "fingerprint",
                "row",
                F.coalesce("root", "set_id").alias("root"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            )
        )
        set_components = materialize(set_components, "rooted")
        representatives = materialize(
            set_components.groupBy("root").agg(F.min("row").alias("leader")), "leaders"
        )
        set_assignments = set_components.drop("row").join(representatives, "root")
        return profiles.join(set_assignments, "fingerprint", "left").select(
            "row",
            "size",
            F.coalesce("leader", "row").alias("leader"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )

    def _profiles(self, texts: DataFrame) -> DataFrame:
        """Compute each row's shingle set size, 128-bit fingerprint, prefix and a unique set id."""
        shingle_words = self.shingle_words
        min_percent = self.min_percent
        sketch = build_frequency_sketch(texts, shingle_words, self.sketch_bits)
        broadcast_sketch = texts.sparkSession.sparkContext.broadcast(sketch)

        def profile_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
            sets = list(iter_shingle_sets(rows["text"], shingle_words))
            rarest = (
                select_rarest_tokens(
                    s, broadcast_sketch.value, prefix_length(len(s), min_percent, HITS)
                )
                for s in sets
            )
            prefixes, n_rare = zip(*rarest)
            tokens = np.concatenate(prefixes).view(np.int64)
            return pa.record_batch(
                {
                    "row": rows["row"],
                    "size": [len(s) for s in sets],
                    "fingerprint": [xxhash.xxh3_128_digest(s) for s in sets],
                    "prefix": pa.ListArray.from_arrays(
                        lengths_to_offsets(list(map(len, prefixes))), tokens
                    ),
                    "n_rare": n_rare,
                }
            )

        def profile_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                profile_batch(batch[row_slice])
                for batch in batches
                for row_slice in iter_slices(batch["text"])
            )

        key_type = texts.schema["row"].dataType.simpleString()
        schema = f"row {key_type}, size long, fingerprint binary, prefix array<long>, n_rare long"
        profiles = texts.mapInArrow(profile_partition, schema)
        return profiles.withColumn("set_id", F.monotonically_increasing_id())

    def _families(self, entries: DataFrame) -> DataFrame:
        """Assign frequently co-occurring sets to families.

        Family ids are negative. Other sets are omitted and later use their set_id as the family id.
        """
        size_ratio = max(100 / self.min_percent, 1.01) ** 2
        bucketed = entries.withColumn(
            "list", F.xxhash64("token", F.floor(F.log(size_ratio, "size")))
        )
        list_sizes = materialize(
            bucketed.groupBy("list").count().where(F.col("count") > 1), "lists"
        )
        family_id = F.max(F.struct("count", "list"))["list"].bitwiseOR(-(1 << 63))
        return (
            bucketed.join(list_sizes, "list")
            .groupBy("set_id", "size")
            .agg(F.sum(F.col("count") - 1).alias("meetings"), family_id.alias("family"))
            .where(F.col("meetings") >= self.family_meetings * F.col("size"))
            .select("set_id", "family")
        )

    def _family_pairs(self, entries: DataFrame, families: DataFrame) -> DataFrame:
        """Return pairs of distinct families whose entries pass the filters in enough posting lists."""
        min_percent = self.min_percent

        def probe_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for token, size, position, family in _iter_posting_lists(batches):
                for probe_idx, match_idx in probe_posting_lists(
                    token, size, position, min_percent, HITS
                ):
                    left, right = np.sort(
                        [family[probe_idx], family[match_idx]], axis=0
                    )
                    min_hits = np.minimum(
                        min_overlap(size[probe_idx], min_percent), HITS
                    )
                    candidates = pa.table(
                        {"left": left, "right": right, "needed": min_hits}
                    )
                    grouped = candidates.filter(left < right).group_by(
                        candidates.column_names, use_threads=False
                    )
                    yield from grouped.aggregate([([], "count_all")]).to_batches()

        return (
            entries.join(families, "set_id", "left")
            .groupBy("token", "size", F.coalesce("family", "set_id").alias("family"))
            .agg(F.min("position").alias("position"))
            .select("token", "size", "position", "family")
            .repartition("token")
            .sortWithinPartitions("token", "size", "position")
            .mapInArrow(
                probe_partition, "left long, right long, needed long, count_all long"
            )
            .groupBy("left", "right")
            .agg((F.sum("count_all") >= F.min("needed")).alias("enough"))
            .where("enough")
            .drop("enough")
        )

    def _members(
        self,
        sets: DataFrame,
        entries: DataFrame,
        families: DataFrame,
        family_pairs: DataFrame,
    ) -> DataFrame:
        """Return the sets that may have a match, with their family and bucket (`lot`) within it.

        The `at_best` bound holds because the tokens before a set's first shared index entry cannot
        occur in any matching set.
        """
        paired_ids = family_pairs.select(
            F.explode(F.array("left", "right")).alias("set_id")
        )
        singletons = (
            paired_ids.where(F.col("set_id") >= 0)
            .distinct()
            .withColumn("family", F.col("set_id"))
        )
        max_slack = F.max(
            jaccard_slack(F.col("size"), F.col("position"), self.min_percent)
        ).alias("at_best")
        bounds = entries.groupBy("set_id").agg(max_slack)
        members = (
            families.unionByName(singletons).join(bounds, "set_id").join(sets, "set_id")
        )
        members = materialize(members, "members")

        group_keys = ["family", "at_best"]
        cumulative_load = F.sum("load").over(
            Window.partitionBy("family").orderBy("at_best")
        )
        group_loads = members.groupBy(*group_keys).agg(
            F.sum(F.col("size") + SET_OVERHEAD).alias("load")
        )
        group_loads = materialize(
            group_loads.withColumn("before", cumulative_load - F.col("load")), "grades"
        )
        bucket = F.floor(
            (F.col("before") + F.pmod(F.xxhash64("set_id"), "load")) / self.block_load
        )
        return (
            members.join(group_loads, group_keys)
            .withColumn("lot", bucket)
            .select("row", *MEMBER)
        )

    def _blocks(self, texts: DataFrame, members: DataFrame) -> DataFrame:
        """Delta-encode each bucket as up to two `BLOCKS` rows: sets near its pivot, and the rest."""
        shingle_words = self.shingle_words
        min_percent = self.min_percent
        arrow_schema = to_arrow_schema(StructType.fromDDL(BLOCKS))

        def iter_shingled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                member_cols = (batch[name].to_pylist() for name in MEMBER)
                yield from zip(
                    *member_cols, iter_shingle_sets(batch["text"], shingle_words)
                )

        def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for (family, _), rows in groupby(
                iter_shingled_rows(batches), lambda row: row[:2]
            ):
                *_, max_slack, ids, copies, shingles = zip(*rows)
                encoded = DeltaEncodedSets.of(ids, copies, shingles)
                min_slack = jaccard_slack(encoded.sizes, encoded.n_changes, min_percent)
                for mask in filter(np.any, (min_slack >= 0, min_slack < 0)):
                    subset = encoded.only(mask)
                    partition_key = {
                        "family": family,
                        "pivot": xxhash.xxh3_128_hexdigest(encoded.pivot),
                        "at_worst": min_slack[mask].min(),
                        "at_best": np.array(max_slack)[mask].max(),
                    }
                    yield dict(
                        part=partition_key,
                        ids=subset.ids,
                        copies=subset.copies,
                        sets=subset.pack(),
                    )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in batched(iter_blocks(batches), 8):
                yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

        candidate_texts, _ = _split_by_bloom_filter(texts, "row", members.select("row"))
        # Flatten the key into top-level columns so that the join reuses the dropDuplicates shuffle.
        join_keys = {
            name: F.coalesce(F.col("row")[name].cast("long"), F.lit(0))
            for name in ROW_KEY
        }
        candidate_texts, members = (
            df.withColumns(join_keys).drop("row") for df in (candidate_texts, members)
        )
        return (
            candidate_texts.dropDuplicates(ROW_KEY)
            .join(members, ROW_KEY)
            .drop(*ROW_KEY)
            .repartition("family", "lot")
            .sortWithinPartitions("family", "lot")
            .mapInArrow(encode_partition, BLOCKS)
            .withColumn("block", F.monotonically_increasing_id())
        )

    def _compare(self, blocks: DataFrame, block_pairs: DataFrame) -> DataFrame:
        """Compute match counts and a spanning forest for each pair of blocks."""
        min_percent = self.min_percent

        def compare_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            packed_pairs = (
                pair
                for batch in batches
                for pair in zip(batch["mine"], batch["theirs"])
            )
            unpacked_pairs = (
                [DeltaEncodedSets.unpack(side.as_py()) for side in pair]
                for pair in packed_pairs
            )
            sorted_pairs = (
                sorted(pair, key=lambda sets: len(sets.ids)) for pair in unpacked_pairs
            )
            results = (
                smaller.links(larger, min_percent) for smaller, larger in sorted_pairs
            )
            for chunk in batched(results, 256):
                yield pa.record_batch(
                    dict(zip(("set_id", "other", "links"), np.vstack(chunk).T))
                )

        block_contents = blocks.select("block", "sets")
        return (
            block_pairs.join(block_contents.toDF("left_block", "mine"), "left_block")
            .join(block_contents.toDF("right_block", "theirs"), "right_block")
            .mapInArrow(compare_partition, "set_id long, other long, links long")
        )


def _shared_index_entries(profiles: DataFrame) -> DataFrame:
    """Return index entries for tokens that occur in multiple prefixes or are too frequent to check."""
    is_frequent = F.col("position") >= F.col("n_rare")
    entry_cols = "token", "set_id", "size", "position"
    token_window = Window.partitionBy("token", "salt")
    entries = (
        profiles.select("*", F.posexplode("prefix").alias("position", "token"))
        .select(*entry_cols, F.when(is_frequent, F.col("set_id")).alias("salt"))
        .withColumn(
            "shared", F.col("salt").isNotNull() | (F.count("*").over(token_window) > 1)
        )
    )
    return materialize(entries.where("shared").select(*entry_cols), "entries")


def _iter_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the batches as column arrays, rechunked so that no posting list is split.

    The input must be sorted by its first column.
    """
    pending = None
    for batch in batches:
        entries = np.array([column.to_numpy() for column in batch.columns], np.int64)
        entries = entries if pending is None else np.hstack([pending, entries])
        complete, pending = np.hsplit(
            entries, [np.searchsorted(entries[0], entries[0, -1])]
        )
        if complete.size:
            yield complete
    if pending is not None:
        yield pending


def _candidate_partition_pairs(blocks: DataFrame, family_pairs: DataFrame) -> DataFrame:
    """Return partition pairs (`a`, `b`), within a family or family pair, whose bounds allow a match.

    Each side has its smallest set id (`first`) and its document count (`documents`). `certain` is
    true if all their sets are guaranteed to match.
    """
    doc_count = F.aggregate("copies", F.lit(0).cast("long"), lambda acc, x: acc + x)
    partitions = blocks.groupBy("part").agg(
        F.min(F.array_min("ids")).alias("first"), F.sum(doc_count).alias("documents")
    )
    partitions = materialize(
        partitions.select("part.family", F.struct("*").alias("totals")), "parts"
    )
    self_pairs = partitions.select(
        F.col("family").alias("left"), F.col("family").alias("right")
    ).distinct()
    a, b = F.col("a.part"), F.col("b.part")
    is_guaranteed_match = (a["pivot"] == b["pivot"]) & (
        a["at_worst"] + b["at_worst"] >= 0
    )
    return (
        family_pairs.unionByName(self_pairs)
        .join(partitions.toDF("left", "a"), "left")
        .join(partitions.toDF("right", "b"), "right")
        .where((a <= b) & (a["at_best"] + b["at_best"] >= 0))
        .select("a", "b", is_guaranteed_match.alias("certain"))
    )


def _block_pairs(blocks: DataFrame, parts: DataFrame) -> DataFrame:
    block_ids = blocks.select("part", "block")
    return (
        parts.select(F.col("a.part").alias("left"), F.col("b.part").alias("right"))
        .join(block_ids.toDF("left", "left_block"), "left")
        .join(block_ids.toDF("right", "right_block"), "right")
        .where(
            (F.col("left") != F.col("right"))
            | (F.col("left_block") <= F.col("right_block"))
        )
        .select("left_block", "right_block")
    )


def _summarize_fully_linked_pairs(blocks: DataFrame, parts: DataFrame) -> DataFrame:
    """Derive match counts and spanning edges from the totals of fully matching partition pairs."""
    a, b = F.col("a"), F.col("b")
    directed_pairs = (
        F.struct(src.alias("own"), dst.alias("other")) for src, dst in ((a, b), (b, a))
    )
    neighbour_totals = (
        parts.select(F.inline(F.array_distinct(F.array(*directed_pairs))))
        .groupBy("own.part")
        .agg(
            F.min("other.first").alias("other"),
            F.sum("other.documents").alias("documents"),
            F.max(F.col("own") == F.col("other")).alias("with_itself"),
        )
    )
    sets = blocks.select(
        "part", F.inline(F.arrays_zip("ids", "copies")).alias("set_id", "copies")
    )
    match_count = F.col("documents") - F.when(
        F.col("with_itself"), F.col("copies")
    ).otherwise(0)
    return (
        sets.join(materialize(neighbour_totals, "partners"), "part")
        .select("set_id", "other", match_count.alias("links"))
        .union(parts.select("a.first", "b.first", F.lit(0)))
    )
