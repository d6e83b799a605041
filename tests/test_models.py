"""Tests for model accuracy on held-out data and invariance to inputs that must not affect predictions."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketwave import Warehouse
from basketwave.models.clusters import shopper_types, build_spend_profiles
from basketwave.models.elasticity import estimate_price_elasticities
from basketwave.models.income import impute_income
from basketwave.models.lifetime import forecast_buyer_lifetimes
from basketwave.models.propensity import score_repeat_propensity
from basketwave.models.raking import rake
from basketwave.operators.periods import month_range
from basketwave.queries import models, models_sql
from basketwave.queries.positions_sql import KPI_BY_POSITION
from tests.compare import assert_same_rows, data_folder, run_sql
from tests.tables import purchases, rows_of, warehouse, weight

BUYER_KEYS = ["id_axis", "position_number", "hhkey"]


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def tables(spark, folder):
    return Warehouse.from_folder(spark, folder)


def test_bootstrap_matches_analytic_standard_error_and_is_deterministic(spark, folder):
    result = models.penetration_bootstrap_error(spark, folder).toArrow()
    analytic_pdf = run_sql(models_sql.PENETRATION_STANDARD_ERRORS, folder).to_pandas()
    merged_pdf = result.to_pandas().merge(analytic_pdf)
    assert len(merged_pdf) == len(analytic_pdf) == len(result)
    assert (merged_pdf.buyers_raw == merged_pdf.n).all()
    np.testing.assert_allclose(merged_pdf.penetration, 100 * merged_pdf.p)
    large_sample_pdf = merged_pdf[
        (merged_pdf.n >= 30) & (merged_pdf["size"] - merged_pdf.n >= 30)
    ]
    assert len(large_sample_pdf) > 50
    np.testing.assert_allclose(
        large_sample_pdf.std_error, large_sample_pdf.error, rtol=0.2
    )
    assert_same_rows(models.penetration_bootstrap_error(spark, folder), result)


def reference_kmeans_cost(points, rng):
    centroids = points[rng.choice(len(points), 5, replace=False)]
    for _ in range(100):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
    return distances.min(axis=1).sum()


def test_shopper_types_give_low_cost_deterministic_kmeans_solution(
    tables, folder, tmp_path
):
    spend_pdf = run_sql(models_sql.SPEND_BY_PRODUCT_GROUP, folder).to_pandas()
    totals = spend_pdf.pivot_table("valuetot", "hhkey", "kind", "sum", fill_value=0)
    shares = totals.div(totals.sum(axis=1), axis=0)

    profiles_df = build_spend_profiles(tables["movements"], tables["articles"])
    clustering = shopper_types(profiles_df, str(tmp_path / "means"), 5)
    assignments_pdf = clustering.households.toPandas().set_index("hhkey").sort_index()
    centroids = shares.groupby(assignments_pdf.cluster_no).mean()
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(assignments_pdf.index) == list(shares.index)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    np.testing.assert_allclose(
        assignments_pdf.distance,
        distances[np.arange(len(assignments_pdf)), assignments_pdf.cluster_no - 1],
        atol=1e-12,
    )
    stored_centroids = clustering.means.toPandas().pivot(
        index="cluster_no", columns="product_group"
    )
    np.testing.assert_allclose(stored_centroids, centroids, atol=1e-12)
    assert (distances.argmin(axis=1) + 1 == assignments_pdf.cluster_no).mean() > 0.98
    rng = np.random.default_rng(1)
    assert assignments_pdf.distance.sum() < 1.15 * min(
        reference_kmeans_cost(shares.to_numpy(), rng) for _ in range(20)
    )
    assert_same_rows(
        shopper_types(
            profiles_df.repartition(5), str(tmp_path / "again"), 5
        ).households,
        clustering.households,
    )


def test_small_distinct_group_gets_separate_cluster(spark, tmp_path):
    noise_expr = "id * 1e-9"
    common_profile_expr = (
        f"map(string(id % 4), 1 - {noise_expr}, 'other', {noise_expr})"
    )
    profiles_df = spark.range(100_000).selectExpr(
        "id AS hhkey", f"if(id < 3, map('rare', 1D), {common_profile_expr}) AS shares"
    )
    assignments_df = shopper_types(profiles_df, str(tmp_path / "means"), 5).households
    actual = rows_of(
        assignments_df.groupBy("cluster_no")
        .agg(F.count("*").alias("n"), F.max("hhkey"))
        .drop("cluster_no")
    )
    assert actual[0] == (3, 2)


def test_distinct_profiles_get_separate_clusters_when_fewer_than_k(spark, tmp_path):
    profiles_df = spark.sql(
        "VALUES (1L, map('a', 1D)), (2L, map('a', 1D)), (3L, map('b', 1D)) AS t(hhkey, shares)"
    )
    row1, row2, row3 = rows_of(
        shopper_types(profiles_df, str(tmp_path / "means"), 5).households
    )
    assert row1[1] == row2[1] != row3[1]
    assert row1[2] == row2[2] == row3[2] == 0


def test_kpis_by_shopper_type_sum_to_overall_totals(spark, awkward_folder):
    by_type_pdf = models.kpi_by_shopper_type(spark, awkward_folder).toPandas()
    assert set(by_type_pdf.position_number_hh.dropna()) <= {1, 2, 3, 4, 5}
    keys = ["id_axis", "position_number", "autolabel"]
    measures = ["value", "trips_raw", "buyers_rp"]
    overall_pdf = run_sql(KPI_BY_POSITION, awkward_folder).to_pandas()
    np.testing.assert_allclose(
        *(
            pdf.groupby(keys, dropna=False)[measures].sum()
            for pdf in (by_type_pdf, overall_pdf)
        )
    )


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_repeat_propensity_beats_baselines_without_data_leakage(spark, tables, folder):
    result = models.repeat_purchase_propensity(spark, folder)
    assert_same_rows(
        result.drop("probability"), run_sql(models_sql.REPEAT_OUTCOMES, folder)
    )

    scored_pdf = result.toPandas()
    labels = scored_pdf.bought_again

    def log_loss(probability):
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    assert log_loss(scored_pdf.probability) < 0.9 * log_loss(labels.mean())
    assert area_under_roc(scored_pdf.probability, labels) > area_under_roc(
        scored_pdf.n_trips, labels
    )

    history_df = tables["movements"].where("year(movedate) < 2024")
    history_only_result = score_repeat_propensity(
        history_df.union(history_df), tables["axis_movement"], 2023
    )
    assert_same_rows(
        history_only_result.drop("bought_again"), result.drop("bought_again")
    )


@pytest.mark.parametrize("history", [[], [(1, 2022, 5), (1, 2023, 2), (2, 2022, 5)]])
def test_repeat_propensity_handles_sparse_or_empty_history(spark, history):
    purchase_rows = [
        {"hhkey": hhkey, "movedate": date(year, month, 1)}
        for hhkey, year, month in [*history, (3, 2023, 9)]
    ]
    tables = warehouse(spark, **purchases(*purchase_rows))
    scored_rows = score_repeat_propensity(
        tables["movements"], tables["axis_movement"], 2023
    ).collect()
    assert scored_rows and all(0 < row.probability < 1 for row in scored_rows)


def test_income_imputation_beats_baseline_without_target_leakage(spark, tables, folder):
    result = models.income_imputation(spark, folder)
    assert_same_rows(
        result.drop("predicted_band"), run_sql(models_sql.KNOWN_INCOME_BANDS, folder)
    )

    predictions_pdf = result.toPandas()
    assert predictions_pdf.predicted_band.between(1, 9).all()
    labeled_pdf = predictions_pdf.dropna()
    baseline_mae = (
        (labeled_pdf.known_band - labeled_pdf.known_band.median()).abs().mean()
    )
    assert (
        labeled_pdf.known_band - labeled_pdf.predicted_band
    ).abs().mean() < 0.85 * baseline_mae

    is_test_household = F.col("hhkey") == int(
        labeled_pdf.sort_values("known_band").hhkey.iloc[0]
    )
    perturbed_df = tables["households"].withColumn(
        "net_income", F.when(is_test_household, "band 9").otherwise(F.col("net_income"))
    )
    perturbed_result = impute_income(
        perturbed_df, tables["movements"], tables["articles"]
    )
    assert rows_of(
        perturbed_result.where(is_test_household), "predicted_band"
    ) == rows_of(result.where(is_test_household), "predicted_band")


def test_income_defaults_to_middle_band_without_training_data(spark):
    tables = warehouse(
        spark,
        households=[
            {"hhkey": 1, "dt_record": date(2023, 1, 1), "net_income": "band 9"}
        ],
    )
    assert rows_of(
        impute_income(tables["households"], tables["movements"], tables["articles"])
    ) == [(1, 9, 5)]


def test_recovers_elasticity_unless_price_is_collinear_with_trend(spark):
    purchase_rows = [
        {
            "hhkey": 1,
            "movedate": month,
            "position_number": position,
            "volumeto": volume,
            "valuetot": volume * price,
        }
        for t, month in enumerate(month_range(date(2020, 1, 1), date(2020, 12, 1)))
        for position, price in ((1, 2.0 + t % 3), (2, 1.1**t))
        for volume in [float(np.exp(4 + 0.01 * t) * price**-1.5)]
    ]
    tables = warehouse(spark, **purchases(*purchase_rows))
    elasticities_df = estimate_price_elasticities(
        tables["movements"], tables["axis_movement"], date(2020, 1, 1)
    )
    identifiable_fit, collinear_fit = rows_of(
        elasticities_df, "position_number", "intercept", "elasticity", "trend"
    )
    assert identifiable_fit == pytest.approx((1, 4, -1.5, 0.01))
    assert collinear_fit == (2, None, None, None)


def test_trip_forecast_beats_prior_year_baseline_on_holdout(tables, folder):
    inputs = tables["movements"], tables["axis_movement"], tables["weights_monthly"]
    forecast_df = forecast_buyer_lifetimes(*inputs, until=date(2023, 12, 31))
    merged_pdf = forecast_df.toPandas().merge(
        run_sql(models_sql.CONTINUOUS_BUYERS_LAST_TWO_YEARS, folder).to_pandas(),
        on=BUYER_KEYS,
    )
    assert len(merged_pdf) > 1000
    assert ((merged_pdf.expected_trips - merged_pdf.after) ** 2).mean() < (
        (merged_pdf.before - merged_pdf.after) ** 2
    ).mean()
    assert merged_pdf.expected_trips.sum() == pytest.approx(
        merged_pdf.after.sum(), rel=0.15
    )
    assert merged_pdf.expected_spend.sum() == pytest.approx(
        merged_pdf.spend.sum(), rel=0.3
    )


def test_inactivity_implies_churn_only_while_household_is_in_panel(spark):
    months = month_range(date(2022, 1, 1), date(2023, 12, 1))
    purchase_months = {
        "loyal": months,
        "lapsed": months[:12],
        "left the panel": months[:12],
    }
    reporting_months = {**purchase_months, "lapsed": months}
    purchase_rows = [
        {"hhkey": hhkey, "movedate": month}
        for hhkey, hh_months in enumerate(purchase_months.values())
        for month in hh_months
    ]
    tables = warehouse(
        spark,
        weights_monthly=[
            weight(hhkey, month)
            for hhkey, hh_months in enumerate(reporting_months.values())
            for month in hh_months
        ],
        **purchases(*purchase_rows),
    )
    forecast_df = forecast_buyer_lifetimes(
        tables["movements"], tables["axis_movement"], tables["weights_monthly"]
    )
    loyal, lapsed, panel_dropout = forecast_df.orderBy("hhkey").collect()
    assert lapsed.p_left > 0.95 and lapsed.expected_trips < 0.5
    assert (loyal.p_left, panel_dropout.p_left) == pytest.approx((0, 0), abs=1e-9)
    assert loyal.trip_rate == pytest.approx(1, rel=0.2)
    assert loyal.expected_spend == pytest.approx(10 * loyal.expected_trips)


def test_heavy_buyer_forecast_matches_observed_trip_rate(spark):
    months = month_range(date(2022, 1, 1), date(2023, 12, 1))
    purchase_rows = [
        {"hhkey": n, "movedate": month, "id_shop": shop}
        for n in (1, 200)
        for month in months
        for shop in range(n)
    ]
    tables = warehouse(spark, **purchases(*purchase_rows))
    forecast_df = forecast_buyer_lifetimes(
        tables["movements"], tables["axis_movement"], tables["weights_monthly"]
    )
    heavy_buyer = forecast_df.where("hhkey = 200").first()
    assert heavy_buyer.trip_rate == pytest.approx(200, rel=0.05)
    assert heavy_buyer.expected_trips == pytest.approx(2400, rel=0.12)


def test_raking_matches_marginal_targets_with_many_cells(spark):
    dimension_exprs = "id % 400 AS a", "id div 400 AS b"
    households_df = spark.range(120_000).selectExpr(
        "id AS hhkey",
        *dimension_exprs,
        "2D AS projected",
        "1D + id % 7 AS start_weight",
    )
    raked_df = rake(households_df, ["a", "b"], sweeps=10)
    for dimension, target in (("a", 600), ("b", 800)):
        np.testing.assert_allclose(
            [
                total
                for _, total in raked_df.groupBy(dimension)
                .sum("raked_weight")
                .collect()
            ],
            target,
        )
