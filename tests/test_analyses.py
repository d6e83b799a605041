"""Tests for buyer analyses, market metrics and audits, using panels small enough to verify by hand."""

from collections import defaultdict
from datetime import date

import pytest

from basketwave.operators.weights import (
    get_purchase_date_range,
    compute_weight_coverage,
)
from basketwave.plans.category_axes import build_category_axes
from basketwave.queries import audits, buyers, market
from tests.awkward_panel import generate_edge_case_tables
from tests.tables import purchases, rows_of, warehouse, weight, write_tables

LAST_YEAR = date(2022, 6, 1)
JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)
MARCH = date(2023, 3, 1)
TOTAL, A, B = 1, 101, 102
ALWAYS_VALID_RANGE = {"reporting_from": date(2000, 1, 1), "to_date": date(2099, 12, 31)}


def approx_rows(*rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, int | float) else value
            for value in row
        )
        for row in rows
    ]


@pytest.fixture
def folder_of(tmp_path):
    def write(**tables):
        write_tables(
            tmp_path, {"panels": [{"id_panel": 1, "projectc": 1000.0}], **tables}
        )
        return str(tmp_path)

    return write


@pytest.fixture
def brands(spark, folder_of):
    """Return a runner for 2023 reports on households 1 to 4, with weights 1 to 4. Household 4 has no purchases."""
    columns = ("hhkey", "movedate", "position_number", "valuetot", "id_shop")
    purchase_rows = [
        (1, LAST_YEAR, A, 30, 1),
        (1, JANUARY, A, 10, 1),
        (1, JANUARY, B, 5, 1),
        (1, MARCH, B, 25, 2),
        (2, FEBRUARY, A, 20, 2),
        (3, LAST_YEAR, B, 7, 1),
    ]
    items = purchases(
        *(dict(zip(columns, row), article=row[2]) for row in purchase_rows)
    )
    items["axis_movement"] = [
        row | override
        for row in items["movements"]
        for override in ({}, {"position_number": TOTAL})
    ]
    folder = folder_of(
        **items,
        weights_monthly=[
            weight(n, month, n)
            for n in (1, 2, 3, 4)
            for month in (JANUARY, FEBRUARY, MARCH)
        ],
        weights_continuous=[
            weight(n, date(y, 1, 1), n, dt_end=date(y, 12, 31))
            for n in (1, 2, 3, 4)
            for y in (2022, 2023)
        ],
        axis_data=[
            {"id_axis": 11, "position_number": brand, "level": 2} for brand in (A, B)
        ],
        axis_members=[
            {"id_axis": 32, "position_number": shop, "id_shop": shop} for shop in (1, 2)
        ],
        articles=[
            {"article": A, "product_group": "tea", **ALWAYS_VALID_RANGE},
            {"article": B, "product_group": "milk", **ALWAYS_VALID_RANGE},
        ],
    )

    def run_report(report, condition, *output_columns):
        result = report(spark, folder).filter(condition)
        return rows_of(
            (
                result.filter("report_year = 2023")
                if "report_year" in result.columns
                else result
            ),
            *output_columns,
        )

    return run_report


def test_trip_frequencies(brands):
    actual = brands(
        buyers.frequency_distribution,
        "position_number = 1",
        "n_trips",
        "buyers",
        "share_at_least",
    )
    assert actual == approx_rows((1, 2, 100), (2, 1, 100 / 3))


def test_cumulative_penetration(brands):
    actual = brands(
        buyers.cumulative_penetration,
        f"position_number = {A}",
        "month_no",
        "new_buyers",
        "penetration",
    )
    assert actual == approx_rows(
        (1, 1, 10), (2, 2, 30), *((month, 0, 30) for month in range(3, 13))
    )


def test_buyer_flows(brands):
    actual = brands(
        buyers.buyer_flows,
        "position_number > 1",
        "position_number",
        "flow",
        "buyers",
        "spend",
        "spend_before",
    )
    assert actual == [
        (A, "new", 2, 40, 0),
        (A, "retained", 1, 10, 30),
        (B, "lost", 3, 0, 21),
        (B, "new", 1, 30, 0),
    ]


def test_switched_spend_is_capped_at_brand_loss(brands):
    assert brands(
        buyers.brand_gain_loss, "true", "from_position", "to_position", "switched"
    ) == approx_rows((A, B, 20))


def test_buyer_overlap(brands):
    actual = brands(
        buyers.buyer_overlap,
        "least(position_number, other_position) > 1",
        "position_number",
        "duplication",
        "affinity",
    )
    assert actual == approx_rows((A, 100 / 3, 10 / 3), (B, 100, 10 / 3))


def test_loyalty(brands):
    actual = brands(
        buyers.brand_loyalty, "true", "position_number", "loyalty", "sole_buyers"
    )
    assert actual == approx_rows((TOTAL, 100, 3), (A, 100 * 50 / 80, 2), (B, 75, 0))


def test_spend_classes(brands):
    actual = brands(
        buyers.heavy_light_buyers,
        "position_number < 102",
        "position_number",
        "buyer_class",
        "spend_share",
    )
    assert actual == approx_rows(
        (TOTAL, "heavy", 50), (TOTAL, "medium", 50), (A, "heavy", 80), (A, "light", 20)
    )


def test_trial_and_repeat(brands):
    actual = brands(
        buyers.trial_and_repeat,
        f"position_number = {B}",
        "trial_month",
        "repeat_30",
        "repeat_90",
        "median_gap",
    )
    assert actual == [(LAST_YEAR, 0, 0, None), (JANUARY, 0, 1, 59)]


def test_basket_affinity(brands):
    actual = brands(
        buyers.trip_basket_affinity,
        "product_group = 'tea'",
        "other_group",
        "trips_both",
        "confidence",
        "lift",
    )
    assert actual == approx_rows(("milk", 1, 1 / 3, 5 / 9))


def test_shopper_conversion(brands):
    columns = (
        "position_number_shop",
        "potential_buyers",
        "buyers_here",
        "spend_anywhere",
        "spend_here",
    )
    assert brands(buyers.shopper_conversion, f"position_number = {A}", *columns) == [
        (1, 1, 1, 10, 10),
        (2, 3, 2, 50, 40),
    ]


def test_value_shares(brands):
    actual = brands(
        market.position_value_share,
        f"position_number = {A}",
        "position_number_shop",
        "value_share",
        "volume_share",
    )
    assert actual == approx_rows((1, 100 * 10 / 15, 50), (2, 100 * 40 / 65, 200 / 3))


def write_priced_panel(folder_of, *rows):
    items = purchases(
        *(
            dict(zip(("movedate", "article", "number", "valuetot"), row), hhkey=1)
            for row in rows
        )
    )
    return folder_of(
        **items,
        weights_monthly=[weight(1, month, 2) for month in (JANUARY, FEBRUARY, MARCH)],
    )


def test_price_index_tracks_prices_and_ignores_product_mix(spark, folder_of):
    january = [(JANUARY, 1, 9, 9), (JANUARY, 2, 1, 10)]
    february = [(FEBRUARY, 1, 10, 10), (FEBRUARY, 2, 9, 90)]
    march = [(MARCH, 1, 1, 2), (MARCH, 2, 1, 10), (MARCH, 3, 1, 500)]
    index = market.matched_price_index(
        spark, write_priced_panel(folder_of, *january, *february, *march)
    )
    assert rows_of(
        index, "month_start", "matched_articles", "price_index"
    ) == approx_rows((JANUARY, 0, 100), (FEBRUARY, 2, 100), (MARCH, 2, 110))


def test_promotion_requires_price_more_than_ten_percent_below_median(spark, folder_of):
    non_promo_rows = [(JANUARY, 1, 1, 10)] * 3 + [
        (FEBRUARY, 1, 1, 9),
        (FEBRUARY, None, 1, 1),
        (FEBRUARY, 1, 0, 4),
    ]
    sales = market.promotion_sales(
        spark, write_priced_panel(folder_of, *non_promo_rows, (FEBRUARY, 1, 2, 14))
    )
    assert rows_of(sales.drop("id_axis", "position_number")) == [
        (JANUARY, 60, 0, 0, 0),
        (FEBRUARY, 56, 28, 12, 50),
    ]


def test_assortment_reach_matches_greedy_reference(spark, awkward_folder):
    tables = generate_edge_case_tables()
    weights = defaultdict(float)
    buyers_by_cell = defaultdict(lambda: defaultdict(set))
    for row in tables["weights_continuous"]:
        year = row["dt_start"].year
        if (row["id_panel"], row["dt_start"], row["dt_end"]) == (
            1,
            date(year, 1, 1),
            date(year, 12, 31),
        ):
            weights[year, row["hhkey"]] = max(
                weights[year, row["hhkey"]], (row["continuo"] or 0) * 1.0005
            )
    items = {
        (row["id_rec"], row["movedate"]): row
        for row in tables["movements"]
        if row["article"] is not None
    }
    for row in tables["axis_movement"]:
        item = items.get((row["id_rec"], row["movedate"]))
        year = row["movedate"].year
        if item and weights[year, item["hhkey"]]:
            buyers_by_cell[year, row["id_axis"], row["position_number"]][
                item["article"]
            ].add((year, item["hhkey"]))

    def sum_weights(households):
        return sum(weights[household] for household in sorted(households))

    expected = []
    for cell, articles in sorted(buyers_by_cell.items()):
        all_buyers, reached = set().union(*articles.values()), set()
        for pick_no in range(1, 11):
            if reached != all_buyers:
                _, article = min(
                    (-sum_weights(article_buyers - reached), article)
                    for article, article_buyers in articles.items()
                )
                new_buyers, reached = (
                    articles[article] - reached,
                    reached | articles[article],
                )
                share = 100 * sum_weights(reached) / sum_weights(all_buyers)
                expected.append(
                    (
                        *cell,
                        pick_no,
                        article,
                        len(new_buyers),
                        sum_weights(new_buyers),
                        sum_weights(reached),
                        share,
                    )
                )
    assert rows_of(buyers.assortment_reach(spark, awkward_folder)) == approx_rows(
        *expected
    )


def test_reclassified_article_uses_category_valid_on_purchase_date(spark, tmp_path):
    tables = warehouse(
        spark,
        **purchases(
            *({"hhkey": 1, "movedate": day} for day in (JANUARY, FEBRUARY, MARCH))
        ),
        articles=[
            {
                "article": 1,
                "product_group": "tea",
                "id_pg": "T",
                **ALWAYS_VALID_RANGE,
                "to_date": JANUARY,
            },
            {
                "article": 1,
                "product_group": "milk",
                **ALWAYS_VALID_RANGE,
                "reporting_from": MARCH,
            },
            {"article": 2, "product_group": "tea", "id_pg": "S", **ALWAYS_VALID_RANGE},
        ],
    )
    category_axes = build_category_axes(tables, str(tmp_path))
    actual = rows_of(category_axes.axis, "id_axis", "position_number", "movedate")
    assert actual == [(1, 1, MARCH), (2, 1, JANUARY), (2, 3, JANUARY)]
    assert [name for *_, name in rows_of(category_axes.registry)] == [
        "milk",
        "tea",
        "S",
        "T",
    ]
    assert category_axes.unplaced_purchases == 1


def test_overlapping_open_ended_weights_expand_only_over_purchase_date_range(
    spark, folder_of
):
    weights = [
        weight(1, date(1900, 1, 1), 1, dt_end=date.max),
        weight(1, JANUARY, 2, dt_start=date(2023, 1, 10), dt_end=date.max),
    ]
    items = purchases(
        *(
            {"hhkey": 1, "movedate": day}
            for day in (date(2023, 1, 9), date(2023, 1, 10), MARCH)
        )
    )
    folder = folder_of(**items, weights_monthly=weights)
    tables = warehouse(spark, **items, weights_monthly=weights)
    assert (
        compute_weight_coverage(
            tables["weights_monthly"],
            tables["panels"],
            get_purchase_date_range(tables["movements"]),
        ).count()
        == 7
    )
    months = market.household_month_rollup(spark, folder)
    assert rows_of(months, "month_start", "value", "trips_fullmass") == [
        (JANUARY, 40, 2.5),
        (MARCH, 30, 1.5),
    ]
    actual = rows_of(
        audits.purchase_dropout_audit(spark, folder), "outcome", "purchases"
    )
    assert actual == [("weighted", 1), ("weighted", 2)]


def test_dropout_audit_reports_first_matching_reason(spark, folder_of):
    days = [
        (9, JANUARY),
        (1, MARCH),
        (1, FEBRUARY),
        (1, JANUARY),
        (1, JANUARY),
        (1, JANUARY),
    ]
    items = purchases(
        *(
            {"hhkey": hhkey, "movedate": day, "valuetot": n}
            for n, (hhkey, day) in enumerate(days)
        )
    )
    rows = items["movements"]
    folder = folder_of(
        movements=rows,
        movement_panel=[rows[4] | {"rwcompen": None}, rows[5]],
        weights_monthly=[weight(1, JANUARY), weight(1, FEBRUARY, None)],
    )
    reasons = [
        "not_in_panel",
        "month_unweighted",
        "null_weight",
        "no_panel_row",
        "null_compensation",
        "weighted",
    ]
    assert rows_of(
        audits.purchase_dropout_audit(spark, folder), "raw_value", "outcome"
    ) == list(enumerate(reasons))


def test_weights_audit_and_panel_turnover(spark, folder_of):
    valid_weights = [weight(1, JANUARY), weight(1, MARCH)]
    duplicate_weights = [weight(2, JANUARY), weight(2, JANUARY, 0, rwbasis=None)]
    overlapping_weights = [weight(3, FEBRUARY, dt_end=MARCH), weight(3, MARCH)]
    folder = folder_of(
        weights_monthly=valid_weights + duplicate_weights + overlapping_weights
    )
    assert rows_of(
        audits.weights_audit(spark, folder), "hhkey", "dt_start", "problem"
    ) == [
        *(
            (2, JANUARY, problem)
            for problem in ("no_stratum", "no_weight", "repeated", "stratum_conflict")
        ),
        (3, FEBRUARY, "not_one_month"),
        (3, MARCH, "overlap"),
    ]
    turnover = rows_of(
        audits.panel_turnover(spark, folder),
        "month_start",
        "joined",
        "stayed",
        "returned",
        "fell_silent",
    )
    assert turnover == [
        (JANUARY, 2, 0, 0, 0),
        (FEBRUARY, 1, 0, 0, 2),
        (MARCH, 0, 1, 1, 0),
    ]


def test_article_version_and_axis_audits(spark, folder_of):
    items = purchases(
        *(
            {"hhkey": 1, "movedate": MARCH, "article": article}
            for article in (None, 1, 2, 3, 4)
        )
    )
    rows = items["movements"]
    versions = [{"article": article, **ALWAYS_VALID_RANGE} for article in (1, 2, 2)]
    versions.append({"article": 3, **ALWAYS_VALID_RANGE, "to_date": JANUARY})
    folder = folder_of(
        movements=rows,
        articles=versions,
        axis_movement=[*rows, rows[0], rows[0] | {"id_rec": 99}],
    )
    problems = [
        (None, "no_article"),
        (2, "several_versions"),
        (3, "no_version"),
        (4, "unknown_article"),
    ]
    assert (
        rows_of(audits.article_version_audit(spark, folder), "article", "problem")
        == problems
    )
    actual = rows_of(
        audits.axis_audit(spark, folder),
        "n_rows",
        "surplus_rows",
        "orphan_rows",
        "registry",
    )
    assert actual == [(7, 1, 1, "missing")]
