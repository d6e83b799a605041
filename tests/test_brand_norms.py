import math
from collections import Counter, defaultdict
from datetime import date

import pytest

from basketwave.models.dirichlet import compute_brand_norms
from basketwave.queries.common_sql import PURCHASES_CTE, CONTINUOUS_SAMPLE_CTE
from basketwave.queries.models import brand_benchmarks
from tests.compare import data_folder, run_sql
from tests.tables import rows_of, table

TRIPS_SQL = f"""WITH {PURCHASES_CTE}, {CONTINUOUS_SAMPLE_CTE}
    SELECT report_year, id_axis, position_number, level = 2 AS is_brand, hhkey, weight,
           count(DISTINCT (movedate, id_shop)) AS n,
           (SELECT sum(weight) FROM steady s WHERE s.report_year = bought.report_year) AS everyone
    FROM bought SEMI JOIN (FROM axis_movement WHERE position_number = 1) USING (id_axis, id_rec, movedate)
    JOIN steady USING (report_year, hhkey) LEFT JOIN axis_data USING (id_axis, position_number)
    GROUP BY report_year, id_axis, position_number, level, hhkey, weight"""


def reference_category_fit(rows):
    """Yield the expected report rows for one category, computing the non-purchase probability per household."""
    category = [row for row in rows if row["position_number"] == 1]
    population = rows[0]["everyone"]
    trips, buyers = Counter(), Counter()
    for row in rows:
        if row["is_brand"]:
            trips[row["position_number"]] += row["weight"] * row["n"]
            buyers[row["position_number"]] += row["weight"]
    shares = {
        brand: brand_trips / sum(row["weight"] * row["n"] for row in category)
        for brand, brand_trips in trips.items()
    }

    def predict_buyers(s, share):
        p_zero = {
            n: math.prod((s * (1 - share) + j) / (s + j) for j in range(n))
            for n in {r["n"] for r in category}
        }
        return sum(row["weight"] * (1 - p_zero[row["n"]]) for row in category)

    def predict_total_buyers(s):
        return sum(predict_buyers(s, share) for share in shares.values())

    low, high = 0.01, 1000
    is_identifiable = not math.isclose(
        predict_total_buyers(low), predict_total_buyers(high)
    )
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if predict_total_buyers(middle) < buyers.total()
            else (low, middle)
        )
    for brand, share in shares.items():
        counts = buyers[brand], predict_buyers(low, share)
        rates = *(100 * count / population for count in counts), *(
            trips[brand] / count for count in counts
        )
        yield rows[0]["report_year"], rows[0]["id_axis"], brand, share, (
            low if is_identifiable else None
        ), *rates


@pytest.mark.parametrize("size", ["awkward", "sf0.01"])
def test_histogram_fit_matches_per_household_reference(spark, awkward_folder, size):
    folder = awkward_folder if size == "awkward" else data_folder(size)
    categories = defaultdict(list)
    for row in run_sql(TRIPS_SQL, folder).to_pylist():
        categories[row["report_year"], row["id_axis"]].append(row)
    expected = sorted(
        row for rows in categories.values() for row in reference_category_fit(rows)
    )
    assert expected and rows_of(brand_benchmarks(spark, folder)) == [
        pytest.approx(row, rel=1e-7) for row in expected
    ]


def test_switching_is_at_lower_bound_for_loyal_buyers_and_null_when_unidentifiable(
    spark,
):
    scenarios = {
        "loyal": [(1, 101), (1, 101), (2, 102), (2, 102)],
        "one trip each": [(1, 101), (2, 102)],
        "one brand": [(1, 101), (1, 101)],
        "no brand": [(1, 2), (1, 2)],
    }
    rows = [
        (day, date(2023, 1, 1 + day), hhkey, None, axis, position)
        for axis, trips in enumerate(scenarios.values())
        for day, (hhkey, brand) in enumerate(trips)
        for position in (1, brand)
    ]
    out_of_category_row = (20, date(2023, 5, 1), 2, None, 2, 102)
    schema = "id_rec long, movedate date, hhkey long, id_shop long, id_axis long, position_number long"
    sample = spark.sql(
        "VALUES (1L, 2023, 1D), (2L, 2023, 1D), (3L, 2023, 2D) AS t(hhkey, report_year, weight)"
    )
    brands = [
        {"id_axis": axis, "position_number": brand, "level": 2}
        for axis in range(4)
        for brand in (101, 102)
    ]
    purchases_df = spark.createDataFrame([*rows, out_of_category_row], schema)
    norms = compute_brand_norms(purchases_df, sample, table(spark, "axis_data", brands))
    assert rows_of(
        norms, "id_axis", "share", "switching", "penetration", "frequency"
    ) == [
        *[(0, 0.5, 0.01, 25, 2)] * 2,
        *[(1, 0.5, None, 25, 1)] * 2,
        (2, 1, None, 25, 2),
    ]
