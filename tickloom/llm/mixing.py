"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998).

A source's target determines the expected number of copies of each of its documents, e.g. 1.4. The
integer part is always taken. Rounding the fractional parts independently would miss the target by
a random error that grows with the source. Instead, each pivotal step randomly transfers mass
between two documents until one of them has an integer count. This preserves both their expected
copies and their combined word count.

The steps form a reduction tree: each node resolves a few hundred documents and passes one residual
to its parent, so no task processes an entire source. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.llm.corpus import uniform
from tickloom.relational.ordered import with_row_numbers
from tickloom.session import materialize
from tickloom.sources.scratch import ScratchDirectory, scratch_space

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Approximate number of documents or residuals aggregated in one node of the reduction tree.
FAN_IN = 512

# Initial accumulator of a node: an empty residual (`held`) and no rounded-up units (`winners`).
INITIAL_SAMPLING_STATE = """named_struct(
    'held', named_struct('words', 0L, 'ticket', 0L, 'mass', 0D, 'coin', 0D),
    'winners', CAST(array() AS array<bigint>))"""


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign `weight_cycle` round-robin to the sources, ordered by code point with nulls last."""
    sources = docs.select("source").distinct()
    numbered = with_row_numbers(sources, "place", [], [asc_nulls_last("source")])
    weight_index = ((col("place") - 1) % len(weight_cycle)).cast("int")
    return numbered.select(
        "source", get(lit(list(map(float, weight_cycle))), weight_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 1,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each row to sample to meet the source weights.

    Returns each row's `size` in words, its source's `source_size` and `target`, its number of
    `copies` and the words `taken`.

    A budget of `scale` times the corpus word count is allocated to the sources in proportion to
    `weights` (source, weight). Each target is capped at `max_copies` times the source's size, and
    the excess is redistributed to the other sources. A source's final residual is rounded to the
    nearest integer, so the source misses its target by at most half a document. The result is
    deterministic for a given `seed` and independent of partitioning.

    A null source is treated like any other, and a source without a positive weight is not sampled.
    A null or blank text has size 0 and gets only the integer part of its expected copies. Duplicate
    rows are all counted and are rounded identically. Texts are never truncated, other columns are
    ignored, `doc_id` may be null, and an empty corpus returns no rows.
    """
    if scale < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "scale must be at least 0, max_copies at least 1 and fan_in at least 2"
        )
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("bigint")
    with scratch_space(docs.sparkSession) as scratch:
        doc_sizes = scratch.keep(
            docs.select("doc_id", *_sampling_keys(seed), word_count.alias("size"))
        )
        targets = scratch.keep(
            _compute_source_targets(doc_sizes, weights, scale, max_copies, scratch)
        )
        # Materialize immediately so downstream operators cannot stop Spark from splitting a skewed
        # source in the join.
        doc_rates = scratch.keep(doc_sizes.join(targets, "origin"))
        units = (
            doc_rates.filter("size > 0 AND rate > floor(rate)")
            .groupBy("origin", "ticket", "documents", "rate")
            .agg(F.sum("size").alias("words"))
            .withColumn("mass", expr("words * (rate - floor(rate))"))
        )
        max_source_docs = targets.agg(F.max("documents")).first()[0] or 0
        rounded_up = _select_rounded_up_units(
            units, max_source_docs, fan_in, scratch
        ).withColumn("extra", lit(1))
        return materialize(
            doc_rates.join(rounded_up, ["origin", "ticket"], "left")
            .withColumn("copies", expr("floor(rate) + zeroifnull(extra)"))
            .selectExpr(
                "doc_id",
                "size",
                "source_size",
                "target",
                "copies * size AS taken",
                "copies",
                "origin.source",
                "ticket",
            )
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row by the number of copies `plan_mix` assigns it, with columns unchanged."""
    plan = plan_mix(docs, weights, scale, max_copies, seed).filter("copies > 0")
    copies = plan.select(_source_join_key(), "ticket", "copies").dropDuplicates(
        ["origin", "ticket"]
    )
    return (
        docs.select(struct("*").alias("row"), *_sampling_keys(seed))
        .join(copies, ["origin", "ticket"])
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return struct("source").alias("origin")


def _sampling_keys(seed: int) -> list[Column]:
    return [_source_join_key(), xxhash64("doc_id", "text", lit(seed)).alias("ticket")]


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    scale: float,
    max_copies: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Compute each source's `target` in words and the sampling `rate` (copies per document) to meet it."""
    weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").alias("weight"))
    )
    sources = scratch.keep(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), count("*").alias("documents"))
        .join(weights, "origin", "left")
        .withColumn("weight", zeroifnull("weight").cast("double"))
    )
    max_words = col("source_size") * max_copies
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(max_words * is_capped.cast("int")),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (scale * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    targets = sources.withColumn(
        "target", least(max_words.cast("double"), weight * words_per_weight)
    )
    return targets.withColumn("rate", zeroifnull(try_divide("target", "source_size")))


def _select_rounded_up_units(
    units: DataFrame, max_source_docs: int, fan_in: int, scratch: ScratchDirectory
) -> DataFrame:
    """Select the sampling units to round up. A unit's `mass` is its fractional rate times its words."""
    rounded_up_dfs, level = [], 0
    while not level or fan_in**level < max_source_docs:
        level += 1
        num_nodes = ceil(col("documents") / float(fan_in**level))
        node_id = pmod(xxhash64("ticket", lit(level)), num_nodes)
        unit = struct(
            "words", "ticket", "mass", uniform("ticket", lit(-level)).alias("coin")
        )
        # Process the longest documents first so the residual is a short one where possible.
        sorted_units = sort_array(collect_list(unit), asc=False)
        outcomes = scratch.keep(
            units.groupBy("origin", "documents", node_id.alias("node"))
            .agg(
                aggregate(
                    sorted_units, expr(INITIAL_SAMPLING_STATE), _pivotal_sampling_step
                ).alias("outcome")
            )
            .select("origin", "documents", "outcome.*")
        )
        rounded_up_dfs.append(
            outcomes.select("origin", explode("winners").alias("ticket"))
        )
        units = outcomes.select("origin", "documents", "held.*")
    rounded_up_dfs.append(units.filter("2 * mass >= words").select("origin", "ticket"))
    return reduce(DataFrame.unionByName, rounded_up_dfs)


def _pivotal_sampling_step(state: Column, unit: Column) -> Column:
    """Transfer as much mass as possible between the current residual and `unit`.

    The direction is random, with probabilities that preserve the expected mass of both.
    """
    residual = state.held
    total_mass = residual.mass + unit.mass
    max_mass = least(residual.words, total_mass)
    min_mass = greatest(total_mass - unit.words, lit(0.0))

    def transfer_mass(receiver: Column, donor: Column) -> Column:
        receiver_rounded_up = struct(
            donor.withField("mass", total_mass - receiver.words).alias("held"),
            array_append(state.winners, receiver.ticket).alias("winners"),
        )
        donor_rounded_down = state.withField(
            "held", receiver.withField("mass", total_mass)
        )
        return when(total_mass >= receiver.words, receiver_rounded_up).otherwise(
            donor_rounded_down
        )

    return (
        when(residual.words == 0, state.withField("held", unit))
        .when(
            unit.coin * (max_mass - min_mass) < residual.mass - min_mass,
            transfer_mass(residual, unit),
        )
        .otherwise(transfer_mass(unit, residual))
    )
