"""Bounded, deterministic sampling of labeled texts for classifier training."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from magnetide.llm.words import sanitize_text

# Rank each label in this many hash buckets so that no single task processes an entire label.
GROUPS_PER_LABEL = 512


@dataclass(frozen=True)
class TrainingSample:
    """A label-balanced sample of distinct texts, capped at `max_rows` and `max_bytes` in total.

    Texts are never truncated. They are selected and ordered by hash, so duplicates count once and
    the sample does not depend on partitioning. A rare label's unused quota goes to other labels.
    """

    max_rows: int = 12_000
    max_bytes: int = 16 << 20

    def teach(
        self,
        train_fn: Callable[[pa.Array, list], tuple],
        docs: DataFrame,
        labels: DataFrame | Column,
    ) -> tuple:
        """Call `train_fn` on the sampled texts and labels and return its result.

        `train_fn` runs in an executor task, so the texts are not collected to the driver. `labels`
        is either a column of `docs` or a DataFrame with doc_id and label columns. Null labels and
        null or empty texts are skipped. A text with multiple labels appears once per label.
        """
        text = sanitize_text("text")
        text_hash = F.xxhash64(text).alias("key")
        text_size = F.octet_length(text).alias("size")
        if isinstance(labels, Column):
            labeled_df = docs.select(text_hash, text_size, labels.alias("label"))
        else:
            labels_df = labels.select("doc_id", "label").distinct()
            labeled_df = (
                docs.select("doc_id", text_hash, text_size)
                .join(labels_df, "doc_id")
                .drop("doc_id")
            )
        bucket_window = Window.partitionBy(
            "label", F.pmod("key", F.lit(GROUPS_PER_LABEL))
        ).orderBy("key")
        candidates_df = (
            labeled_df.filter(
                F.col("label").isNotNull() & F.col("size").between(1, self.max_bytes)
            )
            .distinct()
            .withColumn("turn", F.row_number().over(bucket_window))
            .filter(F.col("turn") <= 8 + 2 * self.max_rows // GROUPS_PER_LABEL)
            .orderBy("turn", "key", "label")
            .limit(self.max_rows)
        )
        examples, remaining_bytes = [], self.max_bytes
        for row in candidates_df.collect():
            if row.size <= remaining_bytes:
                examples.append((row.key, row.label))
                remaining_bytes -= row.size
        if not examples:
            return train_fn(pa.array([], pa.string()), [])
        examples.sort(key=lambda example: (example[0] % 1_000_003, example))

        keys = pa.array([key for key, _ in examples], pa.int64())
        keys_df = F.broadcast(
            docs.sparkSession.createDataFrame(pa.table({"key": keys}))
        )
        matched_df = docs.select(text_hash, text.alias("text")).join(
            keys_df, "key", "left_semi"
        )
        sample_labels = [label for _, label in examples]

        def train_on_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches)
            texts = table["text"].take(pc.index_in(keys, table["key"].combine_chunks()))
            yield pa.record_batch(
                {
                    "learned": [
                        pickle.dumps(train_fn(texts.combine_chunks(), sample_labels))
                    ]
                }
            )

        sample_df = matched_df.dropDuplicates(["key"]).repartition(1)
        return pickle.loads(
            sample_df.mapInArrow(train_on_partition, "learned binary")
            .collect()[0]
            .learned
        )
