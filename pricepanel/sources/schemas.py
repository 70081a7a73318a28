"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType

MONEY = "decimal(18,4)"
MONEY_SUM = "decimal(28,4)"
TIME = "timestamp_ntz"

DRUG_CLASS_LEVELS = ["atc1", "atc2", "atc3", "atc4", "atc5"]

_LIST_ENTRY_COLUMN_TYPES = {
    "list_code": "string",
    "year": "int",
    "month": "int",
    "factory_price": MONEY,
    "retail_price": MONEY,
}

SCHEMAS: dict[str, dict[str, str]] = {
    "price_obs": {
        "product_id": "string",
        "outlet_id": "string",
        "amount": MONEY,
        "observed_at": TIME,
        "received_at": TIME,
    },
    "outlets": {"outlet_id": "string", "segment": "string"},
    "outlet_groups": {
        "outlet_id": "string",
        "family": "string",
        "subfamily": "string",
        "department": "string",
    },
    "products": {
        "product_id": "string",
        "gtin": "string",
        "product_name": "string",
        "laboratory": "string",
        "active_ingredient": "string",
        "atc_class": "string",
        **{
            level + suffix: "string"
            for level in DRUG_CLASS_LEVELS
            for suffix in ("", "_desc")
        },
        "dosage_form": "string",
        "strength": "string",
        "units_per_pack": "int",
        "condition_id": "bigint",
    },
    "conditions": {"condition_id": "bigint", "condition_desc": "string"},
    "crosswalk": {"product_id": "string", "list_code": "string"},
    "list_prices": _LIST_ENTRY_COLUMN_TYPES,
    "tax_flags": {"tax_key": "string", "year": "int", "month": "int", "taxable": "int"},
    "partner_codes": {"product_id": "string", "partner_code": "string"},
    "partner_items": {
        "partner_code": "string",
        "partner_desc": "string",
        "partner_taxable": "int",
    },
    "price_feed": {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
    "list_price_revisions": {
        "revision_id": "bigint",
        **_LIST_ENTRY_COLUMN_TYPES,
        "withdrawn": "boolean",
        "issued_at": TIME,
    },
}

_NARROWER_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    TIME: {"date", "timestamp"},
}


class SchemaError(ValueError):
    """Raised when a declared input column is missing or has an incompatible type."""


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return columns_to_ddl(SCHEMAS[table])


def columns_to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in columns.items())


def conform_to_schema(df: DataFrame, table: str, *extra_exprs: str) -> DataFrame:
    """Validate ``df`` and select the declared columns of ``table``, upcasting narrower types.

    Time zone-aware timestamps are converted to session-local time. ``extra_exprs`` are SQL
    expressions for additional columns.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    for column, expected_type in SCHEMAS[table].items():
        if column not in actual_types:
            raise SchemaError(f"{table}.{column} is missing")
        if not _is_compatible_type(actual_types[column], expected_type):
            actual_type = actual_types[column].simpleString()
            raise SchemaError(
                f"{table}.{column} is {actual_type}, expected {expected_type}"
            )
    casts = [
        f"CAST({column} AS {dtype}) AS {column}"
        for column, dtype in SCHEMAS[table].items()
    ]
    return df.selectExpr(*casts, *extra_exprs)


def _is_compatible_type(actual_type: DataType, expected_type: str) -> bool:
    if expected_type == MONEY and isinstance(actual_type, DecimalType):
        return (
            actual_type.scale <= 4 and actual_type.precision - actual_type.scale <= 14
        )
    return actual_type.simpleString() in {
        expected_type,
        *_NARROWER_TYPES.get(expected_type, ()),
    }
