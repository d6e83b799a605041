"""Schema definitions and validation for the panel tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from basketwave.functions.text import quote_identifier


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], label: str) -> None:
    """Raise ``MissingColumnsError`` if ``df`` lacks any of ``columns``. ``label`` identifies it in the message."""
    existing_columns = df.columns
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{label} lacks the column(s) {', '.join(missing_columns)}"
        )


def month_partition_column(date_column: str) -> str:
    """Return the name of the monthly partition column for ``date_column``. It holds the first day of the month."""
    return f"{date_column}_month_start"


@dataclass(frozen=True)
class TableSchema:
    """A table's column names and types. Only some jobs read the ``optional`` columns.

    If ``dated_by`` is set, the table may also have that column's :func:`month_partition_column`.
    """

    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)
    keeps_other_columns: bool = False
    dated_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return {**self.required, **self.optional}

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def conform(self, df: DataFrame, label: str) -> DataFrame:
        """Validate that ``df`` has the required columns and cast its columns to their declared types."""
        require_columns(df, self.required, label)
        existing_columns = df.columns
        types = self.types | (
            {month_partition_column(self.dated_by): "date"} if self.dated_by else {}
        )
        cast_exprs = [
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in types.items()
            if name in existing_columns
        ]
        extra_columns = (
            [quote_identifier(name) for name in existing_columns if name not in types]
            if self.keeps_other_columns
            else []
        )
        return df.selectExpr(*cast_exprs, *extra_columns)


# Article columns that hold conversion factors to standard units, stored as strings.
UNIT_FACTOR_COLUMNS = (
    "pgsufac1",
    "suinstan",
    "custfac1",
    "custfac2",
    "dwl_washload_num",
)

# Standard questionnaire attributes. A households table may have additional ones, which filters can also use.
HOUSEHOLD_ATTRIBUTE_COLUMNS = (
    "community_size",
    "federal_okrug",
    "federation_subject",
    "age_of_baby",
    "maternity",
    *(f"age_{person}" for person in range(2, 11)),
    "age_of_housewife",
    "net_income",
)

_PURCHASE_FIELDS = {"id_rec": "bigint", "movedate": "date"}
_POSITION_FIELDS = {"id_axis": "bigint", "position_number": "bigint"}
_ARTICLE_VERSION_FIELDS = {
    "article": "bigint",
    "reporting_from": "date",
    "to_date": "date",
}
_WEIGHT_FIELDS = {
    "id_panel": "bigint",
    "dt_start": "date",
    "dt_end": "date",
    "hhkey": "bigint",
    "continuo": "double",
}

TABLE_SCHEMAS = {
    "movements": TableSchema(
        {
            **_PURCHASE_FIELDS,
            "hhkey": "bigint",
            "article": "bigint",
            "id_shop": "bigint",
            "valuetot": "double",
            "volumeto": "double",
            "number": "double",
        },
        optional={"recordau": "string", "loaded_at": "timestamp_ntz"},
        dated_by="movedate",
    ),
    "movement_panel": TableSchema(
        {"id_panel": "bigint", **_PURCHASE_FIELDS, "rwcompen": "double"},
        dated_by="movedate",
    ),
    "weights_monthly": TableSchema(
        {**_WEIGHT_FIELDS, "rwbasis": "string"}, dated_by="dt_start"
    ),
    "weights_continuous": TableSchema(_WEIGHT_FIELDS, dated_by="dt_start"),
    "households": TableSchema(
        {"hhkey": "bigint", "dt_record": "date"},
        optional=dict.fromkeys(HOUSEHOLD_ATTRIBUTE_COLUMNS, "string"),
        keeps_other_columns=True,
        dated_by="dt_record",
    ),
    "axis_movement": TableSchema(
        {**_POSITION_FIELDS, "autolabel": "string", **_PURCHASE_FIELDS},
        dated_by="movedate",
    ),
    "axis_household": TableSchema(
        {
            **_POSITION_FIELDS,
            "autolabel": "string",
            "hhkey": "bigint",
            "dt_record": "date",
        },
        dated_by="dt_record",
    ),
    "axis_members": TableSchema(
        {
            **_POSITION_FIELDS,
            "autolabel": "string",
            **_ARTICLE_VERSION_FIELDS,
            "id_shop": "bigint",
        }
    ),
    "axis_data": TableSchema(
        {
            **_POSITION_FIELDS,
            "level": "int",
            "hide_concat": "string",
            "value_group_name": "string",
        }
    ),
    "articles": TableSchema(
        _ARTICLE_VERSION_FIELDS,
        optional={
            "id_pg": "string",
            "product_group": "string",
            "imputati": "int",
            **dict.fromkeys(UNIT_FACTOR_COLUMNS, "string"),
        },
    ),
    "panels": TableSchema({"id_panel": "bigint", "projectc": "double"}),
    "filter_requests": TableSchema(
        {
            "request_id": "bigint",
            "id_flth": "bigint",
            "client_schema": "string",
            "flt_label": "string",
            "rule_kind": "string",
            "attrs": "array<string>",
            "vals": "array<string>",
            "lo": "int",
            "hi": "int",
        }
    ),
    "filter_conditions": TableSchema(
        {
            "request_id": "bigint",
            "client_schema": "string",
            "flt_label": "string",
            "condition": "string",
        }
    ),
}
