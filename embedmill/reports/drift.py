"""Measure each run's label and embedding drift relative to prior runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embedmill.cluster import checkpoint
from embedmill.functions.vectors import is_finite
from embedmill.schemas import EMBEDDING
from embedmill.sources.runs import extract_run_stamp
from embedmill.sources.tfrecord_reader import select_valid_examples, scan_examples

_FEATURES = ["label", EMBEDDING]
_RUN_KEY = ["run_stamp", "width"]


def compute_run_drift(shards: DataFrame) -> DataFrame:
    """Compute drift per run and vector width, using all prior runs as the baseline.

    Only valid records with a finite, non-empty vector are included. `label_shift` is the total
    variation distance between the run and baseline label distributions, and `mean_shift` is the
    Euclidean distance between their mean vectors. `spread` and `baseline_spread` are mean squared
    distances from the respective means. Metrics that need a baseline are null if there is none.
    Records are aggregated per run, and baselines are computed from running totals.
    """
    width = F.array_size(EMBEDDING)
    records = select_valid_examples(
        scan_examples(shards, f"label string, {EMBEDDING} array<float>")
    )
    valid = records.filter((width > 0) & is_finite(EMBEDDING, width))
    valid = checkpoint(
        valid.select(extract_run_stamp("file_name"), width, *_FEATURES).toDF(
            *_RUN_KEY, *_FEATURES
        )
    )
    vector_drift = checkpoint(_compute_vector_drift(valid))

    # Both distributions sum to one, so the total variation distance is the sum of the positive
    # differences. Only labels present in the run can contribute.
    counts = (
        valid.groupBy(*_RUN_KEY, "label")
        .count()
        .withColumn("before", _sum_over_prior_runs(F.col("count"), "label"))
    )
    share_diff = F.col("count") / F.col("n_records") - F.try_divide(
        "before", "n_baseline"
    )
    label_shift = F.when(
        F.col("n_baseline") > 0,
        F.least(F.sum(F.greatest(share_diff, F.lit(0.0))), F.lit(1.0)),
    )
    drift = (
        counts.join(vector_drift, _RUN_KEY)
        .groupBy(vector_drift.columns)
        .agg(label_shift.alias("label_shift"))
    )
    return drift.select(
        *_RUN_KEY,
        "n_records",
        "n_baseline",
        "label_shift",
        "mean_shift",
        "spread",
        "baseline_spread",
    )


def _compute_vector_drift(records: DataFrame) -> DataFrame:
    dim_stats = (
        records.select(*_RUN_KEY, F.posexplode(EMBEDDING).alias("dim", "value"))
        .groupBy(*_RUN_KEY, "dim")
        .agg(
            F.count("*").alias("n_records"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
        )
    )
    # Center on the first run's mean to avoid catastrophic cancellation between large squared values.
    first_run_mean = F.first("mean").over(
        Window.partitionBy("width", "dim").orderBy("run_stamp")
    )
    count, mean = F.col("n_records"), F.col("mean")
    n_baseline = _sum_over_prior_runs(count, "dim")
    baseline_mean = F.try_divide(_sum_over_prior_runs(count * mean, "dim"), n_baseline)
    baseline_mean_sq = F.try_divide(
        _sum_over_prior_runs(count * (F.col("variance") + mean * mean), "dim"),
        n_baseline,
    )
    drift_cols = {
        "n_baseline": n_baseline,
        "sq_shift": (mean - baseline_mean) ** 2,
        "baseline_variance": baseline_mean_sq - baseline_mean**2,
    }
    return (
        dim_stats.withColumn("mean", mean - first_run_mean)
        .withColumns(drift_cols)
        .groupBy(*_RUN_KEY, "n_records", "n_baseline")
        .agg(
            F.sqrt(F.sum("sq_shift")).alias("mean_shift"),
            F.sum("variance").alias("spread"),
            F.sum("baseline_variance").alias("baseline_spread"),
        )
    )


def _sum_over_prior_runs(value: Column, group_col: str) -> Column:
    window = (
        Window.partitionBy("width", group_col)
        .orderBy("run_stamp")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))
