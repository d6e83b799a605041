"""Impute missing household income bands by ridge regression on demographics and purchase behaviour.

Households are split into folds by a hash of their key, and each fold is predicted by a model trained on
the other folds. A household's reported band therefore never leaks into its own prediction, and the known
bands give an out-of-sample error estimate. The normal equations of all folds are summed in a single pass.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwave.functions.dates import month_of
from basketwave.functions.text import quote_identifier
from basketwave.operators.articles import with_product_group
from basketwave.operators.crosstab import crosstab
from basketwave.operators.joins import disable_broadcast
from basketwave.operators.purchases import deduplicate_purchases
from basketwave.sources.folders import materialize
from basketwave.sources.schemas import require_columns

DEMOGRAPHIC_COLUMNS = ("community_size", "federal_okrug", "age_of_housewife")
LOWEST_BAND, MIDDLE_BAND, HIGHEST_BAND = 1, 5, 9

_NUM_FOLDS = 10
_RIDGE_PENALTY = 2.0

# Feature layout: the intercept, the purchase measures, then the demographics, hashed into a fixed number of slots.
_NUMERIC_FEATURES = (
    "1",
    "zeroifnull(price_level)",
    "zeroifnull(spend_level)",
    "int(price_level IS NULL)",
)
_NUM_CATEGORICAL_SLOTS = 509
_NUM_FEATURES = len(_NUMERIC_FEATURES) + _NUM_CATEGORICAL_SLOTS

# Shrink each household's purchase measures towards the mean by adding this many average pseudo-observations.
_PRIOR_OBSERVATIONS = 5


def _get_latest_demographics(
    households: DataFrame, demographic_columns: Sequence[str]
) -> DataFrame:
    """Return each household's latest ``known_band`` and demographics, breaking ties by the greatest value."""
    require_columns(
        households, ["net_income", *demographic_columns], "table households"
    )
    band_expr = r"try_cast(regexp_extract(net_income, '^band ([1-9])\\z') AS int)"
    column_exprs = {
        "known_band": band_expr,
        **{column: quote_identifier(column) for column in demographic_columns},
    }
    return households.groupBy("hhkey").agg(
        *(
            F.expr(f"max(struct(dt_record, {expr} AS answer)).answer").alias(name)
            for name, expr in column_exprs.items()
        )
    )


def _compute_purchase_levels(movements: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute each household's log unit price and log spend relative to the product group's monthly average."""
    purchases = with_product_group(
        deduplicate_purchases(movements.filter("valuetot > 0 AND volumeto > 0")),
        articles,
    )
    market_keys = ["product_group", "month_start"]
    baskets = (
        purchases.withColumn("month_start", month_of("movedate"))
        .groupBy("hhkey", *market_keys)
        .agg(
            F.expr("avg(ln(valuetot / volumeto)) AS price"),
            F.expr("ln(sum(valuetot)) AS spend"),
        )
    )
    market_averages = baskets.groupBy(*market_keys).agg(
        F.avg("price").alias("usual_price"), F.avg("spend").alias("usual_spend")
    )
    level_exprs = (
        F.expr(
            f"sum({name} - usual_{name}) / (count(*) + {_PRIOR_OBSERVATIONS}) AS {name}_level"
        )
        for name in ("price", "spend")
    )
    return baskets.join(market_averages, market_keys).groupBy("hhkey").agg(*level_exprs)


def _build_features(demographic_columns: Sequence[str]) -> Column:
    """Build a sparse feature array of (``slot``, ``value``). Each demographic column hashes into its own slot range."""
    slots_per_column = _NUM_CATEGORICAL_SLOTS // max(len(demographic_columns), 1)
    values_by_slot = dict(enumerate(_NUMERIC_FEATURES))
    for index, column in enumerate(demographic_columns):
        values_by_slot[
            f"{len(_NUMERIC_FEATURES) + index * slots_per_column} + pmod(hash({quote_identifier(column)}), {slots_per_column})"
        ] = "1"
    return F.array(
        *(
            F.expr(f"struct({slot} AS slot, double({value}) AS value)")
            for slot, value in values_by_slot.items()
        )
    )


def _fit_ridge_by_fold(labelled_df: DataFrame) -> np.ndarray:
    """Return each fold's ridge coefficients, trained on the other folds with the target centred on the middle band."""
    vectors = labelled_df.selectExpr(
        "fold",
        "transform(features, f -> struct(f.slot AS i, f.value AS product)) AS down",
        f"""array_append(transform(features, f -> struct(f.slot AS j, f.value AS product)),
                         struct({_NUM_FEATURES} AS j, double(known_band - {MIDDLE_BAND}) AS product)) AS across""",
    )
    cells = crosstab(vectors, ["fold"], ["product"]).toArrow()
    fold_sums = np.zeros((_NUM_FOLDS, _NUM_FEATURES, _NUM_FEATURES + 1))
    fold_sums[tuple(cells[name].to_numpy() for name in ("fold", "i", "j"))] = cells[
        "product"
    ].to_numpy()
    training_sums = (
        np.delete(fold_sums, fold, axis=0).sum(axis=0) for fold in range(_NUM_FOLDS)
    )
    return np.array(
        [
            np.linalg.solve(
                sums[:, :-1] + _RIDGE_PENALTY * np.eye(_NUM_FEATURES), sums[:, -1]
            )
            for sums in training_sums
        ]
    )


def impute_income(
    households: DataFrame,
    movements: DataFrame,
    articles: DataFrame,
    demographic_columns: Sequence[str] = DEMOGRAPHIC_COLUMNS,
) -> DataFrame:
    """Return each household's ``known_band``, if reported, and its out-of-fold ``predicted_band``."""
    if "net_income" in demographic_columns:
        raise ValueError("net_income is what is predicted, and cannot be a trait")
    features_df = (
        _get_latest_demographics(households, demographic_columns)
        .join(
            disable_broadcast(_compute_purchase_levels(movements, articles)),
            "hhkey",
            "left",
        )
        .select(
            "hhkey",
            "known_band",
            _build_features(demographic_columns).alias("features"),
        )
        .withColumn("fold", F.pmod(F.hash("hhkey"), _NUM_FOLDS))
    )
    features_df = materialize(features_df, "income-features")

    coefficients = _fit_ridge_by_fold(features_df.filter("known_band IS NOT NULL"))
    models = households.sparkSession.createDataFrame(
        pa.table({"fold": range(_NUM_FOLDS), "model": list(coefficients)})
    )
    score_expr = f"aggregate(features, {MIDDLE_BAND}D, (total, f) -> total + f.value * model[f.slot])"
    return features_df.join(models, "fold").selectExpr(
        "hhkey",
        "known_band",
        f"int(least({HIGHEST_BAND}, greatest({LOWEST_BAND}, round({score_expr})))) AS predicted_band",
    )
