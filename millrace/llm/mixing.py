"""Weighted mixing of training data sources using capped water-filling.

A word budget is allocated to sources by weight. Any source that would exceed ``max_epochs`` is capped,
and its excess is redistributed until no source is over its cap. Each document is repeated once per whole
epoch of its source, and the fractional epoch samples documents in seeded hash order up to the word target.
Planning uses only document sizes and never shuffles a source's documents into a single task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.columns import WORD_PATTERN, text_or_empty, unique_column_name
from millrace.operators.joins import size_aware_lookup_join
from millrace.operators.ranking import number_rows
from millrace.storage.scratch import materialize, materialize_with_metrics

MAX_EPOCHS = 2.0
SEED = 42

_BITS_PER_PASS = 10


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that determines how many copies of each document appear in the mix.

    Each source's sampled word count is within half a document of its target, and no document is sampled more
    than ``ceil(max_epochs)`` times. Sampling order depends only on ids, texts and the seed. Rows with a null
    source are treated as one source. Null text has zero words, and a source with no words contributes nothing.
    Rows with the same id, text and source are all counted and are sampled together as one long document.
    Other columns are ignored, and an empty corpus yields an empty mix.
    """

    sizes: DataFrame
    sources: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame | Sequence[float],
        budget: float = 1.0,
        max_epochs: float = MAX_EPOCHS,
        seed: int = SEED,
    ) -> "Mixture":
        """Allocate ``budget`` times the corpus word count across its sources.

        ``weights`` is either a DataFrame of ``source`` and ``weight``, or a sequence that is cycled over the
        sources in code point order, nulls last. In a DataFrame, duplicate entries are summed and missing, null
        or negative weights count as 0. If the budget exceeds what the caps allow, every source with a positive
        weight is allocated its cap.
        """
        if budget < 0 or max_epochs <= 0:
            raise ValueError(
                "the budget must not be negative, and max_epochs must be positive"
            )
        size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
        sizes = materialize(
            docs.select(
                "doc_id",
                _source_join_key().alias("key"),
                size.alias("size"),
                _sampling_hash(seed).alias("draw"),
            )
        )
        sources, metrics = materialize_with_metrics(
            sizes.groupBy("key").agg(
                F.sum("size").alias("source_size"), F.count("*").alias("key_rows")
            ),
            words=F.sum("source_size"),
            most_rows=F.max("key_rows"),
        )
        weighted_sources = materialize(_with_weights(sources, weights))
        allocations = water_fill(
            weighted_sources, budget * (metrics["words"] or 0), max_epochs
        )
        whole_epochs = F.coalesce(
            F.floor(F.try_divide("target", "source_size")), F.lit(0)
        )
        targets = allocations.withColumn("whole_epochs", whole_epochs)
        cutoffs = _compute_hash_cutoffs(sizes, targets, metrics["most_rows"] or 1)
        return cls(sizes, targets.join(cutoffs, "key", "left"), seed)

    def report(self) -> DataFrame:
        """Return sampling statistics for each input row.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled), ``copies``
        and ``source``.
        """
        copies = _copy_count(F.col("draw"), F.col("whole_epochs"), F.col("last_draw"))
        sampled_words = (F.col("size") * copies).alias("taken")
        return size_aware_lookup_join(
            self.sizes, self.sources, ["key"], key_counts=self.sources
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            copies.alias("copies"),
            "key.source",
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Apply the plan to the corpus it was built from, emitting each row unchanged once per planned copy."""
        key_col, plan_col, copy_col = (
            unique_column_name(docs, prefix) for prefix in ("key", "plan", "copy")
        )
        sources = self.sources.withColumnRenamed("key", key_col)
        plans = sources.select(
            key_col, F.struct("whole_epochs", "last_draw").alias(plan_col)
        )
        copies = _copy_count(
            _sampling_hash(self.seed),
            F.col(plan_col)["whole_epochs"],
            F.col(plan_col)["last_draw"],
        )
        return (
            size_aware_lookup_join(
                docs.withColumn(key_col, _source_join_key()),
                plans,
                [key_col],
                "inner",
                sources,
            )
            .withColumn(
                copy_col, F.explode(F.array_repeat(F.lit(0), copies.cast("int")))
            )
            .drop(key_col, plan_col, copy_col)
        )


def water_fill(sources: DataFrame, total_words: float, max_epochs: float) -> DataFrame:
    """Add ``target``, each source's allocation of ``total_words``, based on ``source_size`` and ``weight``.

    Each iteration runs one aggregation and raises the water level (words per unit of weight), until no
    additional source reaches its cap.
    """
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (total_words - capped_words * max_epochs)
                / uncapped_weight
            )
            <= level
        ):
            return sources.withColumn("target", F.least(F.col("weight") * level, cap))
        level = next_level


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        weight = F.greatest(
            F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)
        )
        source_weights = weights.groupBy(_source_join_key().alias("key")).agg(
            F.sum(weight).alias("weight")
        )
        return size_aware_lookup_join(sources, source_weights, ["key"]).fillna(
            0, "weight"
        )
    if not weights or min(weights) < 0:
        raise ValueError("a pattern needs at least one weight, and none below 0")
    with_sort_keys = sources.withColumns(
        {"everything": F.lit(0), "is_null": F.isnull("key.source")}
    )
    weight_cycle = F.lit([float(weight) for weight in weights])
    return number_rows(
        with_sort_keys, "everything", ["is_null", "key"], "position"
    ).select(
        *sources.columns,
        F.get(weight_cycle, (F.col("position") % len(weights)).cast("int")).alias(
            "weight"
        ),
    )


def _compute_hash_cutoffs(
    sizes: DataFrame, targets: DataFrame, max_source_rows: int
) -> DataFrame:
    """Compute ``last_draw``, the inclusive sampling hash cutoff, for each source with a fractional epoch.

    This is a weighted radix select. Each pass sums document sizes by ten more bits of the hash, then narrows
    to the prefix where the running total reaches the remaining word target. This keeps each window partition
    to about a thousand rows.
    """
    n_passes = math.ceil(max_source_rows.bit_length() / _BITS_PER_PASS)
    remaining_words = F.col("target") - F.col("whole_epochs") * F.col("source_size")
    state = targets.select("key", remaining_words.alias("wanted")).where("wanted > 0")
    matches_prefix = F.lit(True)
    preceding_words = F.sum("words").over(
        Window.partitionBy("key").orderBy("prefix")
    ) - F.col("words")
    for shift in [
        *(64 - pass_number * _BITS_PER_PASS for pass_number in range(1, n_passes)),
        0,
    ]:
        state = (
            size_aware_lookup_join(sizes, state, ["key"], "inner", targets)
            .where(matches_prefix)
            .groupBy("key", "wanted", F.shiftright("draw", shift).alias("prefix"))
            .agg(F.sum("size").alias("words"))
            .withColumn("wanted", F.col("wanted") - preceding_words)
            .where((F.col("wanted") > 0) & (F.col("wanted") <= F.col("words")))
        )
        matches_prefix = F.shiftright("draw", shift) == F.col("prefix")
    overshoots_target = (2 * F.col("wanted") < F.col("words")).cast("int")
    return state.select(
        "key", F.try_subtract("prefix", overshoots_target).alias("last_draw")
    )


def _copy_count(
    sampling_hash: Column, whole_epochs: Column, hash_cutoff: Column
) -> Column:
    return whole_epochs + F.when(sampling_hash <= hash_cutoff, 1).otherwise(0)


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))
