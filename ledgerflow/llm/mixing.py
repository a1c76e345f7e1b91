"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of shuffled documents, repeated for a few epochs. A document's virtual finish
time is its queue's cumulative word count divided by the source's target. Sorting by finish time
keeps the sources in proportion throughout the mix, so it can be truncated at the budget.

Running totals are computed over range partitions, so no source has to fit in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from ledgerflow.llm.rows import (
    KEY_COLUMNS,
    column,
    fetch_rows,
    row_key,
    store,
    text_or_empty,
)
from ledgerflow.operators.joins import lookup_join
from ledgerflow.operators.ordered import with_running_totals
from ledgerflow.session import get_shuffle_partitions

MAX_EPOCHS = 3
WEIGHT_CYCLE = (1, 2, 3)

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mix:
    """A sampling plan: the selected documents, their repeat counts and their order."""

    docs: DataFrame
    key_cols: tuple[str, str, str]
    budget: int
    queued: DataFrame
    schedule: DataFrame

    def shares(self) -> DataFrame:
        """Return per-row id, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``."""
        copy_counts_df = self.schedule.groupBy("row").agg(count("*").alias("copies"))
        joined_df = self.queued.join(copy_counts_df, "row", "left").fillna(0, "copies")
        sampled_words = (col("size") * col("copies")).alias("taken")
        doc_id = col("id").alias(self.key_cols[0])
        return joined_df.select(
            doc_id, "size", "source_size", "target", sampled_words, "copies"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus in order, with ``epoch`` and ``word_offset`` columns added."""
        keys_df = self.schedule.select(*KEY_COLUMNS, "epoch", "word_offset")
        # Offsets are evenly distributed up to the budget, so range partitioning needs no sampling.
        num_partitions = get_shuffle_partitions(self.docs.sparkSession)
        partition_id = expr(f"int(word_offset div {self.budget // num_partitions + 1})")
        mixed_df = fetch_rows(self.docs, keys_df, *self.key_cols)
        return mixed_df.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions("word_offset")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float] = WEIGHT_CYCLE,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mix:
    """Sample ``budget_share`` of the total word count, allocated across sources by weight.

    ``weights`` is either a DataFrame of ``source`` and ``weight`` (missing sources get weight 0) or
    a sequence assigned round-robin to the sources in code point order, nulls last. Each target is
    capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight.

    Documents are never split, so each source ends within one document of its target, and the mix
    never exceeds the budget. Null is treated as its own source. Null and blank texts have size 0
    and are excluded. Duplicate rows count as separate documents, ids may be null, and the result
    is deterministic.
    """
    key_cols = id_col, text_col, source_col
    doc_sizes_df = docs.select(
        monotonically_increasing_id().alias("row"),
        column(id_col).alias("id"),
        *row_key(*key_cols),
        _source_sort_key(source_col),
        regexp_count(text_or_empty(text_col), lit(_WORD)).cast("long").alias("size"),
    )
    doc_sizes_df = store(doc_sizes_df)
    sources_df = _with_weights(doc_sizes_df, weights)
    budget = int(budget_share * (sources_df.agg(F.sum("source_size")).first()[0] or 0))
    sources_df = store(_with_targets(sources_df, budget, max_epochs))

    sort_keys = ["queue", xxhash64(*KEY_COLUMNS, lit(seed)), "row"]
    shuffled_df = with_running_totals(doc_sizes_df, sort_keys, ["size"])
    queued_df = store(
        lookup_join(shuffled_df, sources_df, "queue", keys_from=doc_sizes_df)
    )
    return Mix(
        docs,
        key_cols,
        budget,
        queued_df,
        _schedule_epochs(queued_df, budget, max_epochs),
    )


def _source_sort_key(source_col: str) -> Column:
    """Build a non-null source key that sorts the null source last."""
    source = column(source_col).cast("string")
    return struct(source.isNull().alias("is_null"), source.alias("name")).alias("queue")


def _with_weights(
    doc_sizes_df: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    """Compute ``source_size``, ``weight`` and ``words_before`` (in sort order) per ``queue``."""
    sources_df = doc_sizes_df.groupBy("queue").agg(
        F.sum("size").alias("source_size"), lit(1).alias("one")
    )
    sources_df = with_running_totals(sources_df, ["queue"], ["source_size", "one"])
    if isinstance(weights, DataFrame):
        weights_df = weights.groupBy(_source_sort_key("source")).agg(
            F.max("weight").alias("weight")
        )
        sources_df = sources_df.join(weights_df, "queue", "left")
        weight = col("weight")
    else:
        weight_index = ((col("running_one") - 1) % len(weights)).cast("int")
        weight = lit([float(value) for value in weights])[weight_index]
    return sources_df.select(
        "queue",
        "source_size",
        greatest(weight.cast("double"), lit(0.0)).alias("weight"),
        (col("running_source_size") - col("source_size")).alias("words_before"),
    )


def _with_targets(sources_df: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: weight times a shared scale factor, capped at capacity.

    Sources saturate in order of capacity per unit weight. Assuming any prefix is saturated gives a
    lower bound on the scale factor for the rest, so the maximum over all prefixes is exact.
    """
    sources_df = sources_df.withColumn("capacity", col("source_size") * max_epochs)
    cumulative_df = with_running_totals(
        sources_df.filter("weight > 0"),
        [expr("capacity / weight"), "queue"],
        ["capacity", "weight"],
    )
    remaining_words = budget - col("running_capacity") + col("capacity")
    remaining_weight = expr("greatest(overall_weight - running_weight, 0) + weight")
    scale_factor = (
        cumulative_df.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources_df.withColumn(
        "target", least(col("weight") * scale_factor, "capacity")
    )


def _schedule_epochs(queued_df: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Return one row per sampled copy, with its ``epoch`` and ``word_offset`` in the mix."""
    size, target = col("size"), col("target")
    cumulative_words = expr("epoch * source_size + running_size - words_before")
    copies_df = (
        queued_df.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .filter((size > 0) & (cumulative_words - size < target))
        .select(
            "row",
            *KEY_COLUMNS,
            "size",
            "epoch",
            (cumulative_words / target).alias("finish"),
        )
    )
    ordered_df = with_running_totals(
        copies_df, ["finish", *KEY_COLUMNS, "row", "epoch"], ["size"]
    )
    within_budget_df = ordered_df.filter(col("running_size") <= budget)
    return within_budget_df.withColumn("word_offset", col("running_size") - size)
