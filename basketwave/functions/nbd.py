"""Negative binomial distribution (NBD) model of repeat buying, used to correct buyer counts.

If each household's trips are Poisson and the rates are gamma distributed with shape ``k``, the
share of households with no trips is ``(1 + m/k) ** -k``, where ``m`` is the mean number of trips
(Ehrenberg, *Repeat-Buying*, 1988). Panel members underreport trips, so buyers are undercounted.
The correction fits ``k`` to the reported trips, then evaluates the model with ``m`` set to the
compensated mean to estimate the missing buyers.

Arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_SHAPE = 100

# A non-buyer share below this threshold rounds to zero at eight decimal places and is treated as zero.
ZERO_NON_BUYERS_THRESHOLD = 5e-9

_NEWTON_ITERATIONS = 6


def _build_shape_sql(penetration: str, mean_trips: str) -> str:
    """Build a SQL expression that solves for the shape parameter ``k``.

    With ``u = ln(1 + m/k)`` and ``L = -ln(1 - penetration)``, the model is ``ln(expm1(u) / u) = ln(m / L)``.
    The left side is convex with a slope between 1/2 and 1, so Newton's method, started above the
    root, converges to full precision in a few iterations. Then ``k = L / u``.
    """
    poisson_mean = f"-log1p(-({penetration}))"
    target = f"ln(try_divide({mean_trips}, {poisson_mean}))"
    step = (
        "u - (u + ln(-expm1(-u) / u) - goal) / greatest(-1 / expm1(-u) - 1 / u, 0.5D)"
    )
    root = f"aggregate(array_repeat({target}, {_NEWTON_ITERATIONS}), 2 * {target}, (u, goal) -> greatest({step}, goal))"
    return f"""CASE WHEN {target} > 0 THEN least({poisson_mean} / {root}, {MAX_SHAPE})
        WHEN {target} <= 0 THEN {MAX_SHAPE} END"""


def _reach(penetration: str, mean_trips: str, new_mean_trips: str) -> str:
    # The formula uses k twice; binding it in a lambda avoids running the solver twice.
    return f"transform(array({_build_shape_sql(penetration, mean_trips)}), k -> -expm1(-k * log1p(({new_mean_trips}) / k)))[0]"


def fit_shape(penetration: str, mean_trips: str) -> Column:
    """Return the shape ``k`` in (0, 100] that best fits ``penetration``, or null if penetration is outside (0, 1)."""
    return F.expr(_build_shape_sql(penetration, mean_trips))


def extrapolate_penetration(
    penetration: str, mean_trips: str, new_mean_trips: str
) -> Column:
    """Return the penetration predicted by the fitted model at ``new_mean_trips`` trips per household."""
    return F.expr(_reach(penetration, mean_trips, new_mean_trips))


def select_correction_branch(
    buyers: str, trips: str, compensated_trips: str, population: str
) -> Column:
    """Select a stratum's buyer correction rule; null if any input is null or negative, or the population is zero.

    'zero': there are no buyers or no trips. 'cap': penetration is 100%. 'ratio': the repeat rate is
    too low to fit the model. 'nbd': the model applies.
    """
    penetration = f"try_divide({buyers}, {population})"
    return F.expr(
        f"""CASE WHEN {buyers} >= 0 AND {trips} >= 0 AND {compensated_trips} >= 0 AND {population} > 0 THEN CASE
              WHEN {buyers} = 0 OR {trips} = 0 THEN 'zero'
              WHEN 1 - {penetration} < {ZERO_NON_BUYERS_THRESHOLD} THEN 'cap'
              WHEN try_divide({trips}, {population}) < -log1p(-{penetration}) THEN 'ratio'
              ELSE 'nbd'
            END END"""
    )


def compute_corrected_buyers(
    branch: str, buyers: str, trips: str, compensated_trips: str, population: str
) -> Column:
    """Estimate the buyer count corrected for unreported trips, using the rule given by ``branch``."""
    per_household = (
        f"try_divide({total}, {population})"
        for total in (buyers, trips, compensated_trips)
    )
    return F.expr(f"""CASE {branch}
              WHEN 'zero' THEN 0D
              WHEN 'cap' THEN {population}
              WHEN 'ratio' THEN ({buyers}) * try_divide({compensated_trips}, {trips})
              WHEN 'nbd' THEN ({population}) * {_reach(*per_household)}
            END""")
