"""Empirical beta priors for per-group rates."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds on the prior's effective sample size, in documents.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 1000.0


@dataclass(frozen=True)
class BetaPrior:
    """A Beta(mean * strength, (1 - mean) * strength) prior over the groups' true rates."""

    mean: float
    strength: float

    def shrink(
        self, successes: Column, trials: Column, toward: Column | None = None
    ) -> Column:
        """Return a group's posterior mean rate. If given, `toward` overrides the prior mean."""
        prior_mean = F.lit(self.mean) if toward is None else toward
        return (successes + prior_mean * self.strength) / (trials + self.strength)


def fit_beta_prior(
    groups: DataFrame, successes_col: str, trials_col: str, within: str | None = None
) -> BetaPrior:
    """Fit a beta prior to one row per group using the method of moments (Kleinman, 1973).

    The more the groups' rates vary beyond sampling noise, the weaker the prior. If `within` names a
    parent column, only variation among groups with the same parent is used.
    """
    x = F.col(successes_col).cast("double")
    n = F.col(trials_col).cast("double")
    parent_stats = groups.groupBy(within or F.lit("all")).agg(
        F.sum(x).alias("hits"),
        F.sum(n).alias("trials"),
        (F.count("*") - 1).alias("freedom"),
        (F.sum(x * x / n) - F.sum(x) * F.sum(x) / F.sum(n)).alias("scatter"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("weight"),
    )
    stat_columns = ["hits", "trials", "freedom", "scatter", "weight"]
    totals = parent_stats.select(
        [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in stat_columns]
    ).first()
    mean = (totals.hits + 0.5) / (totals.trials + 1)
    excess_dispersion = totals.scatter / (mean * (1 - mean)) - totals.freedom
    max_excess = totals.weight - totals.freedom
    strength = (
        max_excess / excess_dispersion - 1
        if excess_dispersion > 0 and max_excess > 0
        else MAX_STRENGTH
    )
    return BetaPrior(mean, min(max(strength, MIN_STRENGTH), MAX_STRENGTH))
