"""Select a cutoff per rule and stratum from labelled data, with a bounded false rejection rate.

Cutoffs are steps on a grid. A document passes a rule if its step is at most the cutoff step.

First, the good documents in each stratum determine the strictest cutoffs that can be certified.
Their k-th highest step under a rule cuts off k statistically equivalent blocks (Wald, 1943), and
the fraction of all good documents in k blocks has an exact binomial bound, regardless of which
rules produced the blocks. The blocks allowed by this bound are therefore split across the rules,
and its error probability is split across the strata with a Bonferroni correction. A stratum with
fewer blocks than rules uses one shared step for all rules.

The guarantee holds for any cutoff at or above that floor, however it is chosen. The good and bad
labels can then be used to select the cutoff with the fewest misclassifications.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.skew import exclusive_running_total

# Pseudo-rule under which a histogram counts each document at its highest step across all rules.
ALL_RULES = "*"
# The step of a rule's nominal limit, used as the default unless the labels favour another step.
NOMINAL_STEP = 0


def binomial_tails(strata: DataFrame, rate: float) -> DataFrame:
    """Compute the binomial CDF `p_value` per `key` for `n_good` trials and each `n_rejected` up to the mean."""
    n, k = F.col("n_good"), F.col("n_rejected")
    cumulative_window = Window.partitionBy("key").orderBy(k)
    # In log space: P(X = 0) for the first term, then the ratio P(X = k) / P(X = k - 1).
    log_factor = F.when(k == 0, n * F.log1p(F.lit(-rate))).otherwise(
        F.log((n - k + 1) / k * (rate / (1 - rate)))
    )
    return (
        strata.withColumn(
            "n_rejected", F.explode(F.sequence(F.lit(0), F.floor(n * rate)))
        )
        .withColumn("probability", F.exp(F.sum(log_factor).over(cumulative_window)))
        .withColumn("p_value", F.sum("probability").over(cumulative_window))
        .drop("probability")
    )


def _strictest_certified_steps(
    histogram: DataFrame, n_rules: int, rate: float, alpha: float
) -> DataFrame:
    """Return the strictest step (`floor`) per stratum and rule that its `n_good` documents certify."""
    is_joint = F.col("rule") == ALL_RULES
    blocks = F.col("blocks")
    strata = (
        histogram.filter(is_joint).groupBy("key").agg(F.sum("good").alias("n_good"))
    )
    block_budgets = (
        binomial_tails(strata, rate)
        .filter(F.col("p_value") <= alpha)
        .groupBy("key", "n_good")
        .agg(
            (F.max("n_rejected") + 1).alias("blocks"), F.max("p_value").alias("p_value")
        )
    )
    rule_blocks = F.when(is_joint, blocks).otherwise(F.floor(blocks / n_rules))
    floors = (
        histogram.withColumn(
            "above", exclusive_running_total("good", ["key", "rule"], F.desc("step"))
        )
        .join(block_budgets, "key")
        .groupBy(*block_budgets.columns, "rule")
        .agg(F.min(F.when(F.col("above") < rule_blocks, F.col("step"))).alias("floor"))
    )
    joint_floor = F.max(F.when(is_joint, F.col("floor"))).over(
        Window.partitionBy("key")
    )
    return floors.withColumn("floor", F.coalesce("floor", joint_floor)).filter(
        ~is_joint
    )


def select_cutoff_steps(
    histogram: DataFrame, n_rules: int, rate: float, alpha: float
) -> DataFrame:
    """Return the cutoff `step` per certified stratum and rule, with its `floor` and the floor's test result.

    `histogram` counts the `good` and `bad` documents per stratum `key`, `rule` and `step`. In each
    stratum, the probability that the cutoffs reject more than the fraction `rate` of all good
    documents is at most `alpha`. The most lenient candidate is the nominal step, or the floor if
    that is higher. It is selected unless another step misclassifies fewer labelled documents, in
    which case the median of the best steps is used.
    """
    floors = _strictest_certified_steps(histogram, n_rules, rate, alpha)
    keys = ["key", "rule"]
    step = F.col("step")
    gain = F.col("gain")
    max_step = F.greatest("floor", F.lit(NOMINAL_STEP))
    grid = floors.withColumn("step", F.explode(F.sequence("floor", max_step)))
    best_steps = F.sort_array(F.collect_list(step))
    median_step = best_steps[F.shiftright(F.size(best_steps), 1)]
    return (
        grid.join(histogram, [*keys, "step"], "full")
        .withColumn(
            "gain",
            exclusive_running_total(F.col("bad") - F.col("good"), keys, step.desc()),
        )
        .filter(F.col("floor").isNotNull())
        .withColumn("is_best", gain == F.max(gain).over(Window.partitionBy(keys)))
        .filter("is_best")
        .groupBy(floors.columns)
        .agg(
            F.when(F.max(step) == max_step, max_step)
            .otherwise(median_step)
            .alias("step")
        )
    )
