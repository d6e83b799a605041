"""A small synthetic test panel with a high rate of edge cases and data quality issues.

Only the invariants that the jobs rely on hold: keys and dates are non-null, movements with the same
``id_rec`` and ``movedate`` are exact duplicates, and registries have one row per id.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from basketwave.operators.periods import Period, month_range
from basketwave.sources.schemas import UNIT_FACTOR_COLUMNS
from tests.tables import write_tables

MONTHS = month_range(date(2021, 11, 1), date(2024, 8, 1))
HOUSEHOLDS = range(1, 41)
ARTICLES = range(1, 25)
SHOPS = range(1, 7)
FACTOR_TEXTS = [None, "", "N/A", "0", "1,5", "2.5e-1", " 0.75 ", "3", "Infinity"]


class _RandomGenerator(random.Random):
    def rarely(self, default, *alternatives, chance=0.1):
        """Return one of ``alternatives`` with probability ``chance``, otherwise ``default``."""
        return self.choice(alternatives) if self.random() < chance else default

    def weight(self):
        return self.rarely(
            self.uniform(0.5, 2), None, 0.0, -self.uniform(0.1, 1), chance=0.12
        )

    def amount(self):
        return self.rarely(
            round(self.lognormvariate(3, 1.5), 2),
            None,
            0.0,
            -round(self.uniform(1, 9), 2),
        )

    def autolabel(self):
        return self.rarely("", None, 'own, "name" ')

    def interval(self):
        start = self.rarely(
            date(2020, 1, 1), date(2023, 5, 17), date(2024, 3, 10), chance=0.3
        )
        end = self.rarely(
            date(2099, 12, 31), None, date(2023, 5, 17), date(2019, 1, 1), chance=0.25
        )
        return {"reporting_from": start, "to_date": end}

    def repeated(self, rows):
        return [row for row in rows for _ in range(self.rarely(1, 2, 3))]


def _generate_movements(rng):
    rows = []
    for hhkey in [*HOUSEHOLDS, 99]:
        trip_rate = 6 if hhkey == 1 else rng.lognormvariate(-0.3, 0.8)
        for month in MONTHS:
            for _ in range(int(trip_rate * rng.expovariate(1) + 0.5)):
                day = rng.rarely(
                    month + timedelta(days=rng.randrange(28)),
                    month,
                    Period(month, 1).last_day,
                )
                shop = rng.rarely(rng.choice(SHOPS), None, 77)
                for _ in range(rng.randint(1, 4)):
                    load_delay = timedelta(
                        days=rng.rarely(1, 45, 200), seconds=rng.randrange(86400)
                    )
                    rows.append(
                        {
                            "id_rec": sum(row["movedate"] == day for row in rows),
                            "movedate": day,
                            "hhkey": hhkey,
                            "article": rng.rarely(rng.choice(ARTICLES), None, 88),
                            "id_shop": shop,
                            **{
                                name: rng.amount()
                                for name in ("valuetot", "volumeto", "number")
                            },
                            "recordau": rng.rarely(None, "A", ""),
                            "loaded_at": datetime(day.year, day.month, day.day)
                            + load_delay,
                        }
                    )
    return rows


def _generate_monthly_weights(rng):
    for id_panel, households in (
        (1, HOUSEHOLDS[:36]),
        (2, HOUSEHOLDS[30:]),
        (7, HOUSEHOLDS[:1]),
    ):
        for hhkey in households:
            for month in MONTHS:
                for _ in range(rng.rarely(1, 0, 2, 3, chance=0.3)):
                    start = month + timedelta(days=rng.rarely(0, 9, 20))
                    end = Period(month, 1).last_day + timedelta(
                        days=rng.rarely(0, -15, -45, 20, 75, chance=0.2)
                    )
                    stratum = rng.rarely(f"S{hhkey % 3}", None, "S9", "é")
                    yield {
                        "id_panel": id_panel,
                        "hhkey": hhkey,
                        "dt_start": start,
                        "dt_end": end,
                        "rwbasis": stratum,
                        "continuo": rng.weight(),
                    }


def _generate_continuous_weights(rng):
    periods = [
        Period(month, duration)
        for month in MONTHS
        if month.month % 3 == 0
        for duration in (1, 3, 12)
    ]
    return [
        {
            "id_panel": id_panel,
            "hhkey": hhkey,
            "dt_start": p.start,
            "dt_end": p.last_day,
            "continuo": rng.weight(),
        }
        for p in periods
        for hhkey in HOUSEHOLDS
        for id_panel in rng.rarely([1], [], [1, 1], [1, 2], chance=0.3)
    ]


def _generate_snapshot(rng, hhkey, month):
    community_size = ["village", "capital", "town"][hhkey % 3]
    return {
        "hhkey": hhkey,
        "dt_record": month + timedelta(days=rng.rarely(0, 14, chance=0.05)),
        "community_size": rng.rarely(
            community_size, None, "Village", "village ", "village"
        ),
        "federal_okrug": rng.rarely("North", "O'Hara \\ ${x}", chance=0.3),
        "age_of_baby": rng.choice(
            [
                "N/A",
                *(f"{age} monthes" for age in ("07", "7", "007", "12", "100")),
                None,
            ]
        ),
        "maternity": rng.choice(["first child, infant", "NA", None]),
        "age_2": rng.choice(["N/A", " 3", "02", "2.5", "41", "", "NaN", "3d", None]),
        "age_3": rng.choice(["N/A", "1", "4", "unknown"]),
        "age_of_housewife": rng.rarely(["20 to 29", "30 to 39"][hhkey % 2], None),
        "net_income": rng.rarely(
            f"band {hhkey % 9 + 1}", "N/A", None, "band 10", chance=0.3
        ),
    }


def _build_filter_requests():
    village_rule = {
        "rule_kind": "in",
        "attrs": ["community_size"],
        "vals": [" village ", None],
    }
    requests = [
        {**village_rule, "flt_label": "Villages", "id_flth": 7},
        {**village_rule, "flt_label": "VILLAGES"},
        {**village_rule, "flt_label": "Two ids", "id_flth": 8},
        {**village_rule, "flt_label": "two-ids", "id_flth": 9},
        {
            **village_rule,
            "flt_label": "Villages",
            "client_schema": "ACCT_FOOD",
            "id_flth": 30,
        },
        {**village_rule, "flt_label": "Towns", "vals": ["nowhere"]},
        {**village_rule, "flt_label": "Север " + "x" * 400},
        {**village_rule, "flt_label": "Towns", "rule_kind": "not_in"},
        {**village_rule, "flt_label": "towns", "vals": ["town"]},
        {**village_rule, "flt_label": "towns", "rule_kind": "like"},
        {**village_rule, "rule_kind": None},
        {**village_rule, "attrs": ["community_size", "garden_size"]},
        {**village_rule, "attrs": ["community_size", None]},
        {**village_rule, "attrs": ["hhkey"]},
        {**village_rule, "attrs": []},
        {**village_rule, "vals": [None]},
        {
            "flt_label": "Quotes",
            "rule_kind": "in",
            "attrs": ["federal_okrug"],
            "vals": ["O'Hara \\ ${x}"],
        },
        {
            "flt_label": "Babies",
            "rule_kind": "months",
            "attrs": ["age_of_baby"],
            "lo": 7,
            "hi": 120,
        },
        {
            "flt_label": "Toddlers",
            "rule_kind": "range",
            "attrs": ["age_2", "age_3", "age_2"],
            "lo": 0,
            "hi": 3,
        },
        {"rule_kind": "range", "attrs": ["age_2"], "lo": 9, "hi": 1},
        {"rule_kind": "range", "attrs": ["age_2"], "lo": 9},
    ]
    defaults = {"client_schema": "acct_food", "flt_label": ""}
    return [
        {**defaults, **request, "request_id": 100 + i}
        for i, request in enumerate(requests)
    ]


def _build_filter_conditions():
    conditions = {
        "Villages": "lower(Community_Size) = 'village'",
        "Old": "int(age_2) > 9",
        "Blank": None,
        "All": "1 = 1",
    }
    return [
        {
            "request_id": i,
            "client_schema": "acct_food",
            "flt_label": label,
            "condition": condition,
        }
        for i, (label, condition) in enumerate(conditions.items())
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = _RandomGenerator(seed)
    movements = _generate_movements(rng)
    movement_keys = [
        {"id_rec": row["id_rec"], "movedate": row["movedate"]} for row in movements
    ]
    movement_keys += [{"id_rec": 5000, "movedate": month} for month in MONTHS]
    snapshot_keys = [
        (hhkey, month)
        for hhkey in HOUSEHOLDS
        for month in MONTHS
        for _ in range(rng.rarely(1, 0, 2, chance=0.2))
    ]

    def generate_positions(id_axis, candidates):
        chosen = rng.rarely(
            [1, rng.choice(candidates)], [], [rng.choice(candidates)], chance=0.2
        )
        return [
            {
                "id_axis": id_axis,
                "position_number": number,
                "autolabel": rng.autolabel(),
            }
            for number in chosen
        ]

    def generate_article_version(article):
        return {
            "article": article,
            **rng.interval(),
            "id_pg": [None, "a", "B", "é", ""][article % 5],
            "product_group": rng.rarely(
                ["dairy", "snacks", "laundry"][article % 3],
                None,
                "Dairy",
                "soft drinks",
            ),
            "imputati": rng.rarely(1 + article % 3, 0, None),
            **{name: rng.choice(FACTOR_TEXTS) for name in UNIT_FACTOR_COLUMNS},
        }

    tables_allowing_duplicates = {
        "movements": movements,
        "movement_panel": [
            {**key, "id_panel": id_panel, "rwcompen": rng.weight()}
            for key in movement_keys
            for id_panel in rng.rarely([1, 2], [], [1, 1], [2], chance=0.3)
        ],
        "weights_monthly": _generate_monthly_weights(rng),
        "weights_continuous": _generate_continuous_weights(rng),
        "households": [
            _generate_snapshot(rng, hhkey, month) for hhkey, month in snapshot_keys
        ],
        "axis_movement": [
            {**key, **row}
            for key in movement_keys
            for row in generate_positions(
                rng.choice([11, 12]), [2, 101, 102, 103, 1001]
            )
        ],
        "axis_household": [
            {"hhkey": hhkey, "dt_record": month, **row}
            for hhkey, month in snapshot_keys
            for row in generate_positions(41, [2, 3])
        ],
        "axis_members": [
            {"id_shop": shop, **row}
            for shop in SHOPS
            for row in generate_positions(31, [2, 3])
        ]
        + [
            {"article": article, **rng.interval(), **row}
            for article in ARTICLES
            for row in generate_positions(21, [2, 3])
        ],
        "articles": [
            generate_article_version(article)
            for article in ARTICLES
            for _ in range(rng.randint(1, 2))
        ],
    }
    axis_registry = [
        {
            "id_axis": id_axis,
            "position_number": number,
            "level": rng.rarely(min(number // 100 + 1, 2), None),
            "hide_concat": rng.rarely(
                "show", "hide only", "Hide Only", None, chance=0.3
            ),
            "value_group_name": rng.rarely(
                f"Position {number}", None, 'Größe, "XL" ', "two\nlines", chance=0.4
            ),
        }
        for id_axis in (11, 12, 13, 21, 31, 41)
        for number in (1, 2, 3, 101, 102, 900, 1001)
    ]
    return {
        **{
            name: rng.repeated(rows)
            for name, rows in tables_allowing_duplicates.items()
        },
        "axis_data": axis_registry,
        "panels": [
            {"id_panel": id_panel, "projectc": 1000.5 * id_panel}
            for id_panel in (1, 2, 4)
        ],
        "filter_requests": _build_filter_requests(),
        "filter_conditions": _build_filter_conditions(),
    }


def write_edge_case_panel(folder: Path, seed: int = 1) -> None:
    write_tables(folder, generate_edge_case_tables(seed))
