"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of its documents, shuffled and repeated once per epoch. A document's virtual
finish time is the source's cumulative size, including that document, divided by the source's
target. Sorting by finish time interleaves the sources proportionally throughout the stream, which
is then truncated at the total budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from magnetide.llm.ordering import (
    with_global_row_number,
    with_running_total,
    unique_column_name,
)
from magnetide.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text_col: str) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


@dataclass(frozen=True)
class SourceMix:
    """The result of `mix_sources`, with methods to access the sampled rows.

    `sources` has the columns source, source_size, weight and target.
    """

    sources: DataFrame
    _rows: DataFrame
    _served: DataFrame

    def stream(self) -> DataFrame:
        """Return each input row once per time it is sampled, with `epoch` and `mix_offset`.

        `mix_offset` is the total size of all preceding rows in the mix.
        """
        return self._with_input(
            self._rows.join(self._served, "row_id"), "epoch", "mix_offset"
        )

    def summary(self) -> DataFrame:
        """Return every input row with `source_size`, `target` and `taken`.

        `taken` is the row's size multiplied by the number of times it was sampled.
        """
        sample_counts_df = self._served.groupBy("row_id").count()
        summary_df = _join_sources(self._rows, self.sources).join(
            sample_counts_df, "row_id", "left"
        )
        summary_df = summary_df.withColumn(
            "taken", F.col("size") * F.coalesce("count", F.lit(0))
        )
        return self._with_input(summary_df, "source_size", "target", "taken")

    def _with_input(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        temp_col = unique_column_name(self._rows.select("row.*"), "added")
        return (
            df.select("row.*", F.struct(*extra_cols).alias(temp_col))
            .withColumns({name: F.col(temp_col)[name] for name in extra_cols})
            .drop(temp_col)
        )


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> SourceMix:
    """Sample `docs` by source weight, up to a budget of `budget_share` times their total `size`.

    `docs` must have doc_id and source columns. `weights` maps each source to a weight, defaulting
    to 0. If it is a sequence, the weights are assigned round-robin to the sources in code point
    order. Null is treated as a separate source and sorts last. No document is sampled more than
    `max_epochs` times; a source's shortfall is redistributed among the others by weight.

    Documents are never split. The mix never exceeds the budget, and each source ends up within one
    of its documents of its target. A null or negative size counts as 0. Duplicate rows are treated
    as separate documents, and empty input returns an empty mix. Ties in finish time are broken by
    source.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_share < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "weights and budget must not be negative, and there must be an epoch"
        )
    sized_df = docs.select(
        F.struct("*").alias("row"),
        F.monotonically_increasing_id().alias("row_id"),
        "doc_id",
        "source",
        F.greatest(size, F.lit(0)).cast("long").alias("size"),
    )
    sized_df = materialize(sized_df, "sized")
    source_sizes_df = sized_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted_df = materialize(_assign_weights(source_sizes_df, weights), "sources")
    budget = budget_share * (weighted_df.agg(F.sum("source_size")).first()[0] or 0)
    sources_df = _allocate_targets(weighted_df, budget, max_epochs)
    return SourceMix(
        sources_df,
        sized_df,
        _sample_within_budget(
            sized_df.drop("row"), sources_df, budget, max_epochs, seed
        ),
    )


def _assign_weights(source_sizes_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return source_sizes_df.withColumn(
            "weight", F.coalesce(*weight_cases, F.lit(0.0))
        )
    ranked_df = with_global_row_number(
        source_sizes_df, [F.asc_nulls_last("source")], "rank"
    )
    weight_index = (F.col("rank") % len(weights)).cast("int")
    return ranked_df.withColumn(
        "weight", F.lit([float(w) for w in weights])[weight_index]
    ).drop("rank")


def _allocate_targets(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target size by water-filling.

    Increases the allocation per unit of weight until the set of exhausted sources stops changing.
    """
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    unit_share = 0.0
    while True:
        is_exhausted = weight * unit_share >= capacity
        exhausted_size, active_weight = sources_df.agg(
            F.sum(F.when(is_exhausted, capacity)), F.sum(F.when(~is_exhausted, weight))
        ).first()
        next_share = (
            (budget - (exhausted_size or 0)) / active_weight
            if active_weight
            else unit_share
        )
        if next_share <= unit_share:
            return sources_df.withColumn(
                "target", F.least(capacity, weight * unit_share)
            )
        unit_share = next_share


def _join_sources(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Join the per-source columns onto `df` with a null-safe match on source.

    Spark broadcasts the materialized sources if they are small, and otherwise splits skewed
    partitions.
    """
    renamed_df = sources_df.withColumnRenamed("source", "name")
    return df.join(renamed_df, F.col("source").eqNullSafe(F.col("name"))).drop("name")


def _sample_within_budget(
    df: DataFrame, sources_df: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    """Return the row_id, epoch and mix_offset of every row sampled within the budget."""
    candidates_df = (
        _join_sources(df, sources_df)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .filter(F.col("epoch") * F.col("source_size") < F.col("target"))
        .withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "doc_id", "size"))
        .select("row_id", "source", "target", "epoch", "lot", "size")
    )
    queued_df = (
        with_running_total(
            candidates_df, ["epoch", "lot", "row_id"], "size", "queued", per="source"
        )
        .filter(F.col("queued") - F.col("size") < F.col("target"))
        .withColumn("finish", F.col("queued") / F.col("target"))
    )
    order_by = ["finish", F.asc_nulls_last("source"), "epoch", "lot", "row_id"]
    return (
        with_running_total(queued_df, order_by, "size", "served")
        .filter(F.col("served") <= budget)
        .select(
            "row_id", "epoch", (F.col("served") - F.col("size")).alias("mix_offset")
        )
    )
