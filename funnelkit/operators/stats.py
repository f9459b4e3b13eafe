"""Experiment statistics on the user-level funnel: lift against control, two-proportion z tests,
Wilson intervals, sample-ratio and covariate-balance chi-square tests, CUPED variance reduction,
daily sequential monitoring, a Poisson bootstrap of revenue differences and Bayesian win
probabilities.

Every test reduces the funnel to per-variant (or per-variant-and-day) sums with one aggregation,
then does the arithmetic on those few rows; nothing per-user leaves the executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions import day_of
from funnelkit.functions.stats import chi_square_p_value, two_sided_p_value
from funnelkit.operators.activity import qualifying_revenue_lines
from funnelkit.operators.audits import dimension_cells
from funnelkit.operators.cohort import in_assignment_window, variant_name
from funnelkit.spec import ExperimentConfig

WILSON_Z = 1.959963984540054  # two-sided 95% normal quantile


def variant_totals(funnel: DataFrame) -> DataFrame:
    """Per-variant row count and sums used by the tests."""
    return funnel.groupBy("variant").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("view_flag").alias("v"),
        F.sum("confirm_flag").alias("c"),
        F.sum("purchase_flag").alias("p"),
        F.sum("funnel_revenue").alias("revenue"),
        F.sum(F.col("pm_inc_rev") + F.col("confirm_flag") * F.col("base_product_price")).alias("projected"),
    )


def _with_control(per_variant: DataFrame, cfg: ExperimentConfig, keys: list[str], cols: list[str]) -> DataFrame:
    """Treatment rows with the control's values of `cols` at the same `keys` (control_<col>).

    Inputs are per-variant aggregates (at most one row per variant and key), so the window
    partitions hold a handful of rows each."""
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    is_control = F.col("variant") == F.lit(cfg.control.name)
    out = per_variant
    for c in cols:
        out = out.withColumn(f"control_{c}", F.first(F.when(is_control, F.col(c)), ignorenulls=True).over(w))
    return out.where(~is_control)


def variant_lift(funnel: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Per treatment and metric: per-row value, the control's value, absolute and relative lift."""
    totals = variant_totals(funnel)
    n = F.col("n").cast("double")
    metrics = {
        "reach": F.col("v") / n,
        "confirm": F.col("c") / n,
        "purchase": F.col("p") / n,
        "revenue": F.col("revenue").cast("double") / n,
        "projected": F.col("projected").cast("double") / n,
    }
    long = totals.select(
        "variant",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("metric"), v.alias("value")) for k, v in metrics.items()])
        ).alias("m"),
    ).select("variant", "m.metric", "m.value")
    joined = _with_control(long, cfg, ["metric"], ["value"])
    diff = F.col("value") - F.col("control_value")
    return joined.select(
        "variant",
        "metric",
        "value",
        "control_value",
        diff.alias("abs_diff"),
        F.when(F.col("control_value") != 0, diff / F.col("control_value")).alias("rel_lift"),
    )


def two_proportion_z(p_t: Column, n_t: Column, p_c: Column, n_c: Column) -> Column:
    """Pooled two-proportion z statistic from success counts and trial counts; NULL when the
    pooled standard error is 0 or a side is empty."""
    n_t, n_c = n_t.cast("double"), n_c.cast("double")
    pooled = (p_t + p_c) / (n_t + n_c)
    se = F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / n_t + F.lit(1.0) / n_c))
    z = (p_t / n_t - p_c / n_c) / se
    return F.when((n_t > 0) & (n_c > 0) & (se > 0), z)


def conversion_significance(funnel: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Two-sided two-proportion z test of purchase per cohort row, each treatment vs control."""
    totals = variant_totals(funnel).select("variant", "n", "p")
    joined = _with_control(totals, cfg, [], ["n", "p"])
    z = two_proportion_z(F.col("p"), F.col("n"), F.col("control_p"), F.col("control_n"))
    return joined.select(
        "variant",
        F.col("n").alias("n_rows"),
        F.col("p").cast("bigint").alias("purchases"),
        (F.col("p") / F.col("n")).alias("rate"),
        (F.col("control_p") / F.col("control_n")).alias("control_rate"),
        z.alias("z"),
    ).withColumn("p_value", two_sided_p_value(F.col("z")))


def _wilson(k: Column, n: Column) -> tuple[Column, Column, Column]:
    z2 = WILSON_Z * WILSON_Z
    nd = n.cast("double")
    p = k / nd
    centre = (p + z2 / (2 * nd)) / (1 + z2 / nd)
    half = WILSON_Z * F.sqrt(p * (1 - p) / nd + z2 / (4 * nd * nd)) / (1 + z2 / nd)
    ok = n > 0
    return F.when(ok, p), F.when(ok, centre - half), F.when(ok, centre + half)


def conversion_intervals(funnel: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Wilson 95% score intervals for purchase per row and confirm per viewer, per variant. A
    variant without rows has counts of 0 and NULL rates."""
    totals = configured_variants(funnel, cfg).join(variant_totals(funnel), "variant", "left").fillna(0)
    pairs = F.array(
        F.struct(F.lit("purchase").alias("metric"), F.col("p").alias("k"), F.col("n").alias("trials")),
        F.struct(F.lit("confirm").alias("metric"), F.col("c").alias("k"), F.col("v").alias("trials")),
    )
    long = totals.select("variant", F.explode(pairs).alias("m")).select(
        "variant", "m.metric", F.col("m.k").cast("bigint").alias("k"), F.col("m.trials").cast("bigint").alias("n")
    )
    rate, lower, upper = _wilson(F.col("k"), F.col("n"))
    return long.select("variant", "metric", "k", "n", rate.alias("rate"), lower.alias("lower"), upper.alias("upper"))


def configured_variants(like: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """One row per variant of the experiment, whether it has users or not."""
    return like.sparkSession.createDataFrame([(v.name,) for v in cfg.variants], "variant string")


def sample_ratio_check(assigned: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Chi-square goodness of fit of distinct assigned users per variant to an even split."""
    k = len(cfg.variants)
    counted = assigned.groupBy("variant").agg(F.countDistinct("unit_id").alias("observed"))
    observed = configured_variants(assigned, cfg).join(counted, "variant", "left").fillna(0, "observed")
    everything = Window.partitionBy()  # one row per variant
    expected = F.sum("observed").over(everything) / F.lit(float(k))
    with_expected = observed.withColumn("expected", expected)
    cell = (F.col("observed") - F.col("expected")) ** 2 / F.col("expected")
    return with_expected.withColumn("chi_square", F.sum(cell).over(everything)).withColumn(
        "p_value", chi_square_p_value(F.col("chi_square"), F.lit(k - 1))
    )


def covariate_balance_check(cohort: DataFrame) -> DataFrame:
    """Pearson chi-square independence test of variant against each of tier, age band and tenure
    over observed levels. Uses chi2 = N * sum(O^2 / (row * col)) - N, which needs only the
    observed cells, so no variant-by-level grid is materialised."""
    cells = dimension_cells(cohort, ("tier", "age_segment", "tenure")).withColumnRenamed("n_rows", "o")
    rows = Window.partitionBy("dimension", "variant")
    cols = Window.partitionBy("dimension", "level")
    scored = cells.select(
        "dimension",
        "variant",
        "level",
        "o",
        F.sum("o").over(rows).alias("r"),
        F.sum("o").over(cols).alias("c"),
    )
    out = scored.groupBy("dimension").agg(
        (
            F.sum("o").cast("double") * F.sum(F.col("o").cast("double") ** 2 / (F.col("r").cast("double") * F.col("c")))
            - F.sum("o").cast("double")
        ).alias("statistic"),
        ((F.countDistinct("variant") - 1) * (F.countDistinct("level") - 1)).cast("int").alias("degrees_of_freedom"),
    )
    return out.withColumn("p_value", chi_square_p_value(F.col("statistic"), F.col("degrees_of_freedom")))


def cuped_revenue(
    funnel: DataFrame, revenue: DataFrame, revenue_lines: DataFrame, listed_products: DataFrame, cfg: ExperimentConfig
) -> DataFrame:
    """CUPED: revenue per cohort row adjusted by the pre-period upsell revenue of the same user.

    Y is the user's qualifying net revenue since the start (NULL as 0); X the same before the
    start; theta = cov(X, Y) / var(X) pooled over all rows. One aggregation gives per-variant
    moments (Spark's numerically stable var/covar); the pooled moments are combined from them
    with the parallel-variance formula, and var(Y - theta X) per variant follows from
    var Y + theta^2 var X - 2 theta cov(X, Y).
    """
    pre = (
        qualifying_revenue_lines(revenue_lines, listed_products, cfg, since_start=False)
        .where(F.col("unit_id").isNotNull())
        .groupBy("unit_id")
        .agg(F.sum("amount").alias("pre_revenue"))
    )
    rows = (
        funnel.select("unit_id", "variant")
        .join(revenue, "unit_id", "left")
        .join(pre, "unit_id", "left")
        .select(
            "variant",
            F.coalesce(F.col("total_revenue"), F.lit(0)).cast("double").alias("y"),
            F.coalesce(F.col("pre_revenue"), F.lit(0)).cast("double").alias("x"),
        )
    )
    moments = rows.groupBy("variant").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.coalesce(F.var_samp("x"), F.lit(0.0)).alias("vx"),
        F.coalesce(F.var_samp("y"), F.lit(0.0)).alias("vy"),
        F.coalesce(F.covar_samp("x", "y"), F.lit(0.0)).alias("cxy"),
    )
    everything = Window.partitionBy()  # one row per variant
    n = F.col("n_rows").cast("double")
    total_n = F.sum(n).over(everything)
    mean_x = F.sum(n * F.col("mx")).over(everything) / total_n
    mean_y = F.sum(n * F.col("my")).over(everything) / total_n
    pooled = moments.select(
        "*",
        mean_x.alias("mean_x"),
        F.sum((n - 1) * F.col("vx") + n * (F.col("mx") - mean_x) ** 2).over(everything).alias("m2x"),
        F.sum((n - 1) * F.col("cxy") + n * (F.col("mx") - mean_x) * (F.col("my") - mean_y))
        .over(everything)
        .alias("cxy_pooled"),
    )
    theta = F.when(F.col("m2x") > 0, F.col("cxy_pooled") / F.col("m2x")).otherwise(F.lit(0.0))
    with_theta = pooled.withColumn("theta", theta)
    t = F.col("theta")
    return with_theta.select(
        "variant",
        "n_rows",
        F.col("my").alias("mean_y"),
        (F.col("my") - t * (F.col("mx") - F.col("mean_x"))).alias("mean_y_adj"),
        F.when(F.col("n_rows") > 1, F.col("vy")).alias("var_y"),
        F.when(F.col("n_rows") > 1, F.col("vy") + t * t * F.col("vx") - 2 * t * F.col("cxy")).alias("var_y_adj"),
        "theta",
    )


def first_assignment_days(assignments: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Earliest in-window assignment date per (unit_id, variant)."""
    return (
        assignments.where(in_assignment_window(cfg))
        .groupBy("unit_id", variant_name(cfg).alias("variant"))
        .agg(F.min(day_of("assigned_at")).alias("first_day"))
    )


def day_grid(variants: DataFrame, start, end) -> DataFrame:
    """Every (variant, day) from start to end inclusive, generated per variant row."""
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    return variants.select("variant", F.explode(days).alias("day"))


def sequential_monitor(funnel: DataFrame, assignments: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """For each day of the assignment window and treatment: rows and purchases of users assigned
    by that day (earliest in-window assignment), and the z test against control on the same
    restriction. Activity is not cut at the day."""
    spec = cfg.spec
    daily = (
        funnel.join(first_assignment_days(assignments, cfg), ["unit_id", "variant"], "inner")
        .groupBy("variant", "first_day")
        .agg(F.count(F.lit(1)).alias("dn"), F.sum("purchase_flag").alias("dp"))
    )
    variants = configured_variants(funnel, cfg)
    grid = day_grid(variants, spec.start_date, spec.last_assignment_day)
    running = Window.partitionBy("variant").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = (
        grid.join(daily.withColumnRenamed("first_day", "day"), ["variant", "day"], "left")
        .select(
            "variant",
            "day",
            F.coalesce(F.sum("dn").over(running), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum("dp").over(running), F.lit(0)).cast("bigint").alias("purchases"),
        )
    )
    joined = _with_control(cumulative, cfg, ["day"], ["n_rows", "purchases"])
    z = two_proportion_z(F.col("purchases"), F.col("n_rows"), F.col("control_purchases"), F.col("control_n_rows"))
    return joined.select("day", "variant", "n_rows", "purchases", z.alias("z")).withColumn(
        "p_value", two_sided_p_value(F.col("z"))
    )


# Poisson(1) cumulative probabilities P(K <= k) for k = 0..11, for bootstrap weights.
_POISSON1_CDF = np.cumsum([np.exp(-1.0) / np.prod(np.arange(1, k + 1)) for k in range(12)])


def _splitmix64(x: np.ndarray) -> np.ndarray:
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _bootstrap_sums(replicates: int):
    def run(batches):
        reps = np.arange(replicates, dtype=np.uint64)
        for pdf in batches:
            if pdf.empty:
                continue
            seeds = pdf["seed"].to_numpy().astype(np.int64).view(np.uint64)
            with np.errstate(over="ignore"):
                bits = _splitmix64(seeds[:, None] * np.uint64(1000003) + reps[None, :])
            uniform = (bits >> np.uint64(11)).astype(np.float64) / float(1 << 53)
            weights = np.searchsorted(_POISSON1_CDF, uniform).astype(np.float64)
            y = pdf["y"].to_numpy(dtype=np.float64)
            for variant, idx in pdf.groupby("variant").indices.items():
                w = weights[idx]
                yield pd.DataFrame(
                    {
                        "variant": variant,
                        "replicate": np.arange(replicates, dtype=np.int32),
                        "w": w.sum(axis=0),
                        "wy": (w * y[idx, None]).sum(axis=0),
                    }
                )

    return run


def revenue_bootstrap_interval(funnel: DataFrame, cfg: ExperimentConfig, replicates: int = 400) -> DataFrame:
    """Poisson-bootstrap 95% percentile interval of the difference in funnel revenue per cohort
    row, each treatment against control.

    Each row draws a Poisson(1) weight per replicate from a hash of its key, so the result does
    not depend on partitioning. Executors reduce their rows to weighted sums per (variant,
    replicate); only variants x replicates rows are shuffled.
    """
    rows = funnel.select(
        "variant",
        F.col("funnel_revenue").cast("double").alias("y"),
        F.xxhash64("unit_id", "variant", "tier", "age_segment", "tenure").alias("seed"),
    )
    sums = (
        rows.mapInPandas(_bootstrap_sums(replicates), "variant string, replicate int, w double, wy double")
        .groupBy("variant", "replicate")
        .agg(F.sum("w").alias("w"), F.sum("wy").alias("wy"))
        .select("variant", "replicate", (F.col("wy") / F.col("w")).alias("mean"))
    )
    diffs = _with_control(sums, cfg, ["replicate"], ["mean"]).select(
        "variant", (F.col("mean") - F.col("control_mean")).alias("diff")
    )
    point = variant_totals(funnel).select("variant", (F.col("revenue").cast("double") / F.col("n")).alias("mean"))
    estimates = _with_control(point, cfg, [], ["mean"]).select(
        "variant", (F.col("mean") - F.col("control_mean")).alias("diff")
    )
    bounds = diffs.groupBy("variant").agg(
        F.percentile("diff", F.lit(0.025)).alias("lower"),
        F.percentile("diff", F.lit(0.975)).alias("upper"),
        F.count(F.lit(1)).alias("replicates"),
    )
    return estimates.join(bounds, "variant", "inner").select("variant", "diff", "lower", "upper", "replicates")


def _win_counts(params: list[tuple[str, float, float]], draws_per_task: int):
    names = [p[0] for p in params]
    alpha = np.array([p[1] for p in params])
    beta = np.array([p[2] for p in params])

    def run(batches):
        for pdf in batches:
            for task_id in pdf["id"].to_numpy():
                rng = np.random.default_rng(int(task_id))
                samples = rng.beta(alpha[:, None], beta[:, None], size=(len(names), draws_per_task))
                winners = np.bincount(samples.argmax(axis=0), minlength=len(names))
                yield pd.DataFrame({"variant": names, "wins": winners.astype(np.int64)})

    return run


def bayes_win_probability(
    funnel: DataFrame, cfg: ExperimentConfig, draws: int = 400_000, tasks: int = 40
) -> DataFrame:
    """Posterior probability that each variant has the highest purchase rate per cohort row,
    with independent Beta(1 + P, 1 + N - P) posteriors, by Monte Carlo spread over Spark tasks.
    The posterior parameters are per-variant totals, one row per configured variant, which are read
    once; a variant without rows keeps its prior."""
    counted = configured_variants(funnel, cfg).join(variant_totals(funnel), "variant", "left").fillna(0)
    rows = sorted((r.variant, int(r.n), int(r.p)) for r in counted.select("variant", "n", "p").collect())
    params = [(variant, 1.0 + p, 1.0 + n - p) for variant, n, p in rows]
    per_task = max(1, draws // tasks)
    spark = funnel.sparkSession
    totals = spark.createDataFrame(rows, "variant string, n bigint, p bigint")
    wins = (
        spark.range(0, tasks, 1, numPartitions=min(tasks, 8))
        .mapInPandas(_win_counts(params, per_task), "variant string, wins bigint")
        .groupBy("variant")
        .agg(F.sum("wins").alias("wins"))
    )
    return totals.join(wins, "variant", "left").select(
        "variant",
        F.col("n").alias("n_rows"),
        F.col("p").alias("purchases"),
        (F.coalesce(F.col("wins"), F.lit(0)) / F.lit(float(per_task * tasks))).alias("win_probability"),
    )


SEGMENT_DIMENSIONS = ["tier", "age_segment", "tenure"]


def benjamini_hochberg(p_value: Column, order_key: list[str]) -> Column:
    """Benjamini-Hochberg adjusted q-value of each row's p-value among all rows with one: q for
    rank i of m is min over ranks j >= i of p_j * m / j, capped at 1. Meant for aggregated rows
    (one per test), so the unpartitioned window holds a handful of rows."""
    tests = Window.partitionBy()
    ascending = Window.partitionBy().orderBy(p_value.asc_nulls_last(), *order_key)
    descending = (
        Window.partitionBy()
        .orderBy(p_value.desc_nulls_first(), *[F.col(c).desc() for c in order_key])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    m = F.count(p_value).over(tests)
    raw = p_value * m / F.row_number().over(ascending)
    return F.when(p_value.isNotNull(), F.least(F.lit(1.0), F.min(raw).over(descending)))


def segment_significance(funnel: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Per segment (tier, age band, tenure) and treatment: purchases per cohort row against the
    control's in the same segment, the pooled two-proportion z test, and Benjamini-Hochberg
    q-values over all segment tests with a p-value. Segments with no control or no treatment
    rows have NULL z, p and q."""
    cells = funnel.groupBy("variant", *SEGMENT_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("n"), F.sum("purchase_flag").cast("bigint").alias("p")
    )
    joined = _with_control(cells, cfg, SEGMENT_DIMENSIONS, ["n", "p"])
    z = two_proportion_z(F.col("p"), F.col("n"), F.col("control_p"), F.col("control_n"))
    tested = joined.select(
        "variant",
        *SEGMENT_DIMENSIONS,
        F.col("n").alias("n_rows"),
        F.col("p").alias("purchases"),
        (F.col("p") / F.col("n")).alias("rate"),
        F.col("control_n").cast("bigint").alias("control_rows"),
        (F.col("control_p") / F.col("control_n")).alias("control_rate"),
        z.alias("z"),
    ).withColumn("p_value", two_sided_p_value(F.col("z")))
    return tested.withColumn(
        "q_value", benjamini_hochberg(F.col("p_value"), ["variant", *SEGMENT_DIMENSIONS])
    )
