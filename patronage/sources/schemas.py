"""Explicit schemas for the input tables. Types are never inferred, so numeric-looking string IDs stay strings."""

from collections.abc import Mapping

Schema = Mapping[str, str]

ORDER_LINE: Schema = {
    "invoice": "string",
    "line_no": "int",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "timestamp_ntz",
    "price": "double",
    "customer_id": "bigint",
    "country": "string",
}
CLEAN_LINE: Schema = {**ORDER_LINE, "total_price": "double"}

RECEIPT_LINE: Schema = {
    "client_id": "string",
    "transaction_id": "string",
    "transaction_datetime": "timestamp_ntz",
    "regular_points_received": "double",
    "express_points_received": "double",
    "regular_points_spent": "double",
    "express_points_spent": "double",
    "purchase_sum": "double",
    "product_quantity": "double",
}

_TRIAL_CLIENT: Schema = {
    "client_id": "string",
    "treatment_flg": "int",
    "target_flg": "int",
}
_UPLOADED_LINE: Schema = {
    "upload_id": "bigint",
    "line_no": "bigint",
    "line_text": "string",
}

# Alternative header names that source files may use for a column.
HEADER_ALIASES = {"day_no": "day", "target_flg": "target"}

TRIAL_MODELS = ("score_a", "score_b", "score_c", "score_response")

TABLES: Mapping[str, Schema] = {
    "invoice_lines": {**ORDER_LINE, "sheet_name": "string"},
    "grocery_lines": {
        "basket_id": "bigint",
        "household_key": "bigint",
        "day_no": "int",
        "product_id": "bigint",
        "quantity": "int",
        "sales_value": "double",
        "week_no": "int",
    },
    "grocery_products": {
        "product_id": "bigint",
        "department": "string",
        "commodity_desc": "string",
        "sub_commodity_desc": "string",
    },
    "household_demographics": {"household_key": "bigint"},
    "loyalty_members": {
        "client_id": "string",
        "first_issue_date": "timestamp_ntz",
        "first_redeem_date": "timestamp_ntz",
        "age": "int",
        "gender": "string",
    },
    "loyalty_purchases": RECEIPT_LINE,
    "campaign_outcomes": _TRIAL_CLIENT,
    "trial_scores": {**_TRIAL_CLIENT, **dict.fromkeys(TRIAL_MODELS, "double")},
    "backtest_forecasts": {
        "customer_id": "bigint",
        "window_id": "int",
        "model_name": "string",
        "fold": "string",
        "country": "string",
        "forecast": "double",
        "buy_chance": "double",
        "raw_low": "double",
        "raw_high": "double",
        "later_spend": "double",
    },
    "sequence_exports": {
        "customer_id": "bigint",
        "revenue_text": "string",
        "frequency_text": "string",
        "aov_text": "string",
    },
    "order_uploads": _UPLOADED_LINE,
    "trial_uploads": _UPLOADED_LINE,
}

# Columns whose values may contain line breaks.
FREE_TEXT_COLUMNS = frozenset(
    {
        "description",
        "commodity_desc",
        "line_text",
        "revenue_text",
        "frequency_text",
        "aov_text",
    }
)


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
