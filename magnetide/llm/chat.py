"""Chat formatting for reply trees: select root-to-leaf paths and format each as a conversation.

Paths are resolved by pointer jumping, so a tree of depth d takes about log2(d) self-joins. These
joins carry only ids and scores. Text is joined once, to the selected paths, and aggregated into
segments with a bounded number of turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from magnetide.llm.ordering import with_global_row_number
from magnetide.llm.words import sanitize_text
from magnetide.scratch import materialize

BRANCH_COLUMNS = ("branch", "branch_score", "n_turns")
DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
        ("branch", pa.int32()),
    ]
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `start`, the role, `body`, the text, `end` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting one after the `<` of any
    marker. Every marker in the output therefore comes from the template, and escaping is reversible.
    """

    start: str = "<turn>"
    body: str = "<text>"
    end: str = "</turn>"

    def __post_init__(self) -> None:
        markers = {self.start, self.body, self.end}
        if len(markers) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in markers
        ):
            raise ValueError("markers must be three different names in angle brackets")

    def escape(self, text: Column) -> Column:
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for marker in (self.start, self.body, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"<\\{marker[1:]}"))
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one (role, text) pair per turn."""
        turns = formatted.split(f"{self.end}\n")[:-1]
        parts = (turn.removeprefix(self.start).split(self.body) for turn in turns)
        return [(self.unescape(role), self.unescape(text)) for role, text in parts]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to messages that each reply to the previous one.

    Null turns sort last. Rows with the same turn are all kept, ordered by role and text hash.
    """
    sort_keys = ["conv_id", F.asc_nulls_last("turn"), "role", F.xxhash64("text")]
    numbered = with_global_row_number(
        turns.select("conv_id", "turn", "role", "text"), sort_keys, "message_id"
    )
    # A first turn's parent_id points outside its conversation, which makes that turn a root.
    return numbered.withColumns(
        {"parent_id": F.col("message_id") - 1, "score": F.lit(0.0)}
    )


def select_best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on each conversation's top `branches` root-to-leaf paths (all if None).

    `messages` has conv_id, message_id, parent_id, role, text and score. The result has conv_id,
    branch (1-based), branch_score, n_turns, position (0-based), role and text. Branches are ranked
    by mean message score, with ties broken by longest path and then by smallest leaf id.

    A message whose parent is null or not in its conversation is a root. A null score counts as 0,
    and null conv_ids form one conversation. Messages with a null id, and those in or descended from
    a reply cycle, are dropped. Duplicate message ids are resolved by keeping the highest score.
    """
    if branches is not None and branches < 1:
        raise ValueError("branches must be at least 1")
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")

    def deduplicate_messages(*columns: str) -> DataFrame:
        return (
            messages.where(F.col("message_id").isNotNull())
            .groupBy(_message_key("conv_id", "message_id").alias("node"))
            .agg(F.max(F.struct(score, "parent_id", *columns)).alias("message"))
            .select("node", "message.*")
        )

    nodes = materialize(deduplicate_messages(), "replies")
    parent_key = _message_key("node.conv_id", "parent_id")
    resolved, ancestor_tables = _build_ancestor_tables(
        nodes.select("node", parent_key.alias("above"), "score")
    )

    mean_score = F.col("score") / F.col("depth")
    rank_window = Window.partitionBy("node.conv_id").orderBy(
        mean_score.desc(), F.desc("depth"), "node.id"
    )
    leaves = resolved.join(
        nodes.select(parent_key.alias("node")).distinct(), "node", "left_anti"
    ).select(
        "node",
        F.row_number().over(rank_window).alias("branch"),
        mean_score.alias("branch_score"),
        F.col("depth").alias("n_turns"),
        (F.col("depth") - 1).alias("position"),
    )
    selected_leaves = (
        leaves if branches is None else leaves.where(F.col("branch") <= branches)
    )
    return (
        materialize(_expand_ancestors(selected_leaves, ancestor_tables), "paths")
        .join(deduplicate_messages("role", "text"), "node")
        .select("node.conv_id", *BRANCH_COLUMNS, "position", "role", "text")
    )


def _message_key(conv_id_col: str, message_id_col: str) -> Column:
    return F.struct(
        F.col(conv_id_col).alias("conv_id"), F.col(message_id_col).alias("id")
    )


def _build_ancestor_tables(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each node's depth and path score, plus a table of 2^k-th ancestors for each k.

    An unresolved node holds the total score of the `depth` messages on its path below the ancestor
    `above`. Each iteration adds that ancestor's totals and advances the pointer.
    """
    max_conv_size = (
        edges.groupBy("node.conv_id").count().agg(F.max("count")).first()[0] or 0
    )
    unresolved = edges.withColumn("depth", F.lit(1).cast("long"))
    resolved = unresolved.limit(0)
    ancestor_tables = []
    # No path is longer than its conversation, so nodes unresolved at that bound lead into a cycle.
    while 1 << len(ancestor_tables) <= max_conv_size and not unresolved.isEmpty():
        ancestor_tables.append(unresolved.select("node", "above"))
        ancestors = unresolved.unionByName(resolved).select(
            F.col("node").alias("above"),
            F.struct("above", "score", "depth").alias("up"),
        )
        joined = unresolved.join(ancestors, "above", "left").select(
            "node",
            "up.above",
            (F.col("score") + F.coalesce("up.score", F.lit(0))).alias("score"),
            (F.col("depth") + F.coalesce("up.depth", F.lit(0))).alias("depth"),
        )
        joined = materialize(joined, "ancestors")
        unresolved = joined.where(F.col("above").isNotNull())
        resolved = resolved.unionByName(joined.where(F.col("above").isNull()))
    return resolved, ancestor_tables


def _expand_ancestors(
    leaves: DataFrame, ancestor_tables: Sequence[DataFrame]
) -> DataFrame:
    """Return one row for each leaf and each of its ancestors, using binary lifting.

    Every distance is a unique sum of powers of two, so each ancestor is reached exactly once.
    """
    path_nodes = leaves
    for level, ancestor_table in reversed(list(enumerate(ancestor_tables))):
        ancestor = F.struct(
            F.col("above").alias("node"),
            (F.col("position") - (1 << level)).alias("position"),
        )
        node_and_ancestor = F.inline(F.array(F.struct("node", "position"), ancestor))
        path_nodes = path_nodes.join(ancestor_table, "node", "left").select(
            *BRANCH_COLUMNS, node_and_ancestor
        )
        path_nodes = path_nodes.where(F.col("position") >= 0)
    return path_nodes


def format_paths(
    paths: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = 1_000,
) -> DataFrame:
    """Format `select_best_paths` output as conv_id, branch, branch_score, `text` and `loss_spans`.

    A path of up to `turns_per_segment` turns produces one row. A longer path is split into
    `n_segments` rows so that no task has to hold all of it in memory. Concatenating their texts in
    `segment` order gives the full conversation.

    Each loss span gives the start and length of the escaped text of a turn whose role is in
    `loss_roles`. Offsets are 0-based, in code points and relative to the row. A null role or text
    is treated as an empty string. Empty input returns an empty result.
    """
    if turns_per_segment < 1:
        raise ValueError("turns_per_segment must be at least 1")
    segment_cols = {
        "segment": F.floor(F.col("position") / turns_per_segment),
        "n_segments": F.ceil(F.col("n_turns") / turns_per_segment),
    }
    role = template.escape(sanitize_text("role"))
    prefix = F.concat(F.lit(template.start), role, F.lit(template.body))
    suffix = f"{template.end}\n"
    segment_window = Window.partitionBy("conv_id", "branch", "segment").orderBy(
        "position"
    )
    length = F.length("body").cast("long")
    start = F.sum(F.length("turn")).over(segment_window) - len(suffix) - length
    span = F.struct(start.alias("start"), length.alias("length"))
    sorted_turns = F.array_sort(F.collect_list(F.struct("position", "turn")))
    return (
        paths.withColumns(
            {**segment_cols, "body": template.escape(sanitize_text("text"))}
        )
        .withColumn("turn", F.concat(prefix, "body", F.lit(suffix)))
        .withColumn("span", F.when(F.col("role").isin(*loss_roles), span))
        .groupBy("conv_id", "branch", "branch_score", *segment_cols)
        .agg(
            F.array_join(sorted_turns["turn"], "").alias("text"),
            F.array_sort(F.collect_list("span")).alias("loss_spans"),
        )
    )


def _compute_digest(segments: Iterable[dict], template: ChatTemplate) -> dict:
    """Compute the counts and SHA-256 digests of one conversation, one segment at a time."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for text, spans in map(itemgetter("text", "loss_spans"), segments):
        turns = template.parse(text)
        span_texts = (
            text[span["start"] : span["start"] + span["length"]] for span in spans
        )
        loss_text = "".join(map(template.unescape, span_texts))
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def compute_path_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute each path's counts and digests (`DIGEST_SCHEMA`) from only its text and loss spans.

    They match those of the original turns if and only if formatting was lossless. SHA-256 must be
    computed sequentially, so the segments of a long path are streamed through a single task.
    """
    path_keys = ["conv_id", "branch"]

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        paths = groupby(rows, itemgetter(*path_keys))
        digests = (
            dict(zip(path_keys, key)) | _compute_digest(segments, template)
            for key, segments in paths
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), DIGEST_SCHEMA)
            for chunk in batched(digests, 4096)
        )

    input_cols = [*path_keys, "text", "loss_spans"]
    is_single_segment = F.col("n_segments") == 1
    sorted_segments = (
        formatted.where(~is_single_segment)
        .repartition(*path_keys)
        .sortWithinPartitions(*path_keys, "segment")
    )
    single_segment_digests, multi_segment_digests = (
        df.select(input_cols).mapInArrow(
            digest_partition, from_arrow_schema(DIGEST_SCHEMA)
        )
        for df in (formatted.where(is_single_segment), sorted_segments)
    )
    return single_segment_digests.union(multi_segment_digests)
