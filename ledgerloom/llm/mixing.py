"""Temperature-based source mixing: weights are proportional to a power of each token share.

An exponent of 1 keeps the natural shares and 0 weights all sources equally. A source's token budget
covers zero or more full epochs plus a partial one. Its documents are hashed into blocks, each epoch
visits the blocks in a different permutation, and the last epoch stops when the budget is exhausted.

Only built-in Spark functions are used. A source of n documents has √n blocks, and only the block
totals and the boundary block are sorted, so a large source never lands in a single partition. The
plan has one row per source, from which each document's sample count is computed independently.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import unique_column_name
from ledgerloom.llm.expressions import positions, text_or_empty, split_words
from ledgerloom.llm.workspace import Workspace, workspace
from ledgerloom.operators.skew import broadcast_if_small, exclusive_running_total
from ledgerloom.sources.scratch import materialize

# Each job evaluates all midpoints reachable in five bisection steps; four jobs give 1e-6 precision.
_INTERVALS_PER_JOB, _BISECTION_JOBS = 2**5, 4


def _source_key() -> Column:
    """Return the source as a null-safe join key."""
    return F.array(F.col("source").cast("string"))


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", text_or_empty())


def _block_order(
    seed: int, key: Column, epoch: Column, doc_hash: Column, num_blocks: Column
) -> Column:
    """Return the sort key of a document's block in the given epoch's permutation."""
    return F.xxhash64(
        F.lit(seed), key, epoch.cast("bigint"), F.pmod(doc_hash, num_blocks)
    )


def _broadcast_sources_if_small(sources_df: DataFrame) -> DataFrame:
    return broadcast_if_small(sources_df, 160 + F.octet_length(F.array_join("key", "")))


def find_exponent(
    totals: DataFrame, budget_share: float, target_entropy: float, max_epochs: float
) -> float:
    """Use bisection to find the exponent at which the entropy or epoch count reaches its limit.

    `totals` holds each source's positive `tokens` count. Both metrics rise as the exponent falls,
    so the result is the smallest exponent in [0, 1] within both limits, or 1 if there is none.
    """
    exponent = F.col("exponent")
    tokens = F.col("tokens")
    power = F.pow(tokens, exponent)
    entropy = F.log(F.sum(power)) - exponent * F.sum(power * F.log(tokens)) / F.sum(
        power
    )
    epochs = F.max(power / tokens) / F.sum(power) * F.sum(tokens) * budget_share
    within_limits = (entropy <= F.log(F.count("*")) * target_entropy + 1e-12) & (
        epochs <= max_epochs
    )
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_JOBS):
        width = (high - low) / _INTERVALS_PER_JOB
        candidates = F.lit([low + step * width for step in range(_INTERVALS_PER_JOB)])
        by_exponent = totals.withColumn("exponent", F.explode(candidates)).groupBy(
            "exponent"
        )
        results = by_exponent.agg(within_limits).collect()
        high = min(
            (value for value, is_feasible in results if is_feasible), default=high
        )
        if high == low:
            break
        low = high - width
    return high


def _compute_budgets(
    totals: DataFrame, exponent: float, budget_share: float
) -> DataFrame:
    power = F.pow("tokens", F.lit(exponent))
    total_tokens, total_power = totals.agg(F.sum("tokens"), F.sum(power)).first()
    budget = F.round(F.col("weight") * F.lit(total_tokens) * budget_share).cast(
        "bigint"
    )
    return (
        totals.withColumns(
            {"exponent": F.lit(exponent), "weight": power / F.lit(total_power)}
        )
        .withColumns({"budget": budget, "blocks": F.ceil(F.sqrt("documents"))})
        .withColumn("whole_epochs", F.expr("budget div tokens"))
    )


def _partial_epoch_cutoffs(
    work: Workspace, doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return the boundary block and last sampled hash for each source with a partial epoch."""
    key = F.col("key")
    remaining = F.col("left")
    size = F.col("size")
    block_order = _block_order(
        seed, key, F.col("whole_epochs"), F.col("ticket"), F.col("blocks")
    )
    doc_blocks = doc_sizes.join(_broadcast_sources_if_small(budgets), "key").select(
        "key",
        "ticket",
        "size",
        block_order.alias("block"),
        F.expr("budget % tokens").alias("left"),
    )
    boundary_blocks = work.table(
        doc_blocks.groupBy("key", "block", "left")
        .agg(F.sum(size).alias("size"))
        .withColumn("left", remaining - exclusive_running_total(size, ["key"], "block"))
        .filter((remaining > 0) & (remaining <= size))
        .drop("size")
    )
    # A document is sampled if the budget covers at least half of its tokens.
    is_sampled = (
        exclusive_running_total(size, ["key"], "ticket") + size / 2 <= remaining
    )
    return (
        doc_blocks.drop("left")
        .join(_broadcast_sources_if_small(boundary_blocks), ["key", "block"])
        .groupBy("key", "block", "left", "ticket")
        .agg(F.sum(size).alias("size"))
        .withColumn("drawn", F.when(is_sampled, F.col("ticket")))
        .groupBy("key")
        .agg(
            F.struct(
                F.max("block").alias("block"), F.max("drawn").alias("ticket")
            ).alias("last")
        )
    )


def plan_mixture(
    docs: DataFrame,
    target_entropy: float = 1.0,
    max_epochs: float = math.inf,
    budget_share: float = 1.0,
    tokens: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the `tokens`, `exponent`, `weight`, `budget` and cutoff of each source with tokens.

    The mixture holds `budget_share` times the corpus's tokens. It is flattened until its entropy
    reaches `target_entropy` times the maximum entropy, or the smallest source is repeated
    `max_epochs` times; a corpus that is already that flat keeps its shares. `tokens` names a token
    count column, where null and negative values count as 0; by default, word counts are used.
    """
    if not 0 <= target_entropy <= 1 or not 0 < budget_share <= max_epochs:
        raise ValueError(
            "target_entropy must be in [0, 1] and budget_share in (0, max_epochs]"
        )
    size = (
        F.size(split_words(text_or_empty()))
        if tokens is None
        else F.greatest(tokens, F.lit(0))
    )
    columns = {
        "key": _source_key(),
        "ticket": _sampling_hash(seed),
        "size": size.cast("bigint"),
    }
    with workspace(docs.sparkSession, "mixing") as work:
        doc_sizes = work.table(
            docs.select(*(value.alias(name) for name, value in columns.items()))
        )
        totals = work.table(
            doc_sizes.groupBy("key")
            .agg(F.count("*").alias("documents"), F.sum("size").alias("tokens"))
            .filter(F.col("tokens") > 0)
        )
        exponent = find_exponent(totals, budget_share, target_entropy, max_epochs)
        budgets = _compute_budgets(totals, exponent, budget_share)
        plan = budgets.join(
            _partial_epoch_cutoffs(work, doc_sizes, budgets, seed), "key", "left"
        )
        return materialize(plan.select(F.col("key")[0].alias("source"), "*"))


def mix_sources(
    docs: DataFrame,
    target_entropy: float = 1.0,
    max_epochs: float = math.inf,
    budget_share: float = 1.0,
    tokens: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample the mixture defined by `plan_mixture`, with one row each time a document is sampled.

    Adds the zero-based `epoch`, `source_weight` and `block_order`; sorting by `block_order` visits
    the blocks of all sources in random order. Each source deviates from its budget by at most half
    a document, regardless of its length, and sampling does not depend on row order.

    Null is treated as a distinct source, and sources of equal size get equal weights. Null and
    empty texts use no budget and are sampled with their block, but a source with no tokens is
    dropped. Duplicate rows all count and are sampled together as one document; IDs may be null. See
    the package docstring for how empty tables and column name collisions are handled.
    """
    plans = plan_mixture(docs, target_entropy, max_epochs, budget_share, tokens, seed)
    plan_col = unique_column_name(docs, "plan")
    plan = F.col(plan_col)
    doc_hash = _sampling_hash(seed)

    def block_order(epoch: Column) -> Column:
        return _block_order(seed, plan["key"], epoch, doc_hash, plan["blocks"])

    sort_key = F.struct(
        block_order(plan["whole_epochs"]).alias("block"), doc_hash.alias("ticket")
    )
    num_samples = plan["whole_epochs"] + F.when(sort_key <= plan["last"], 1).otherwise(
        0
    )
    return (
        docs.join(
            _broadcast_sources_if_small(plans).select(F.struct("*").alias(plan_col)),
            _source_key() == plan["key"],
        )
        .withColumn("epoch", F.explode(positions(num_samples)))
        .withColumns(
            {
                "source_weight": plan["weight"],
                "block_order": block_order(F.col("epoch")),
            }
        )
        .drop(plan_col)
    )
