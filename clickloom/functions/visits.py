"""Visit-record schema and the expressions that classify visit rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.functions.text import split_pieces

# The 13 fields of a visit record, in log order, with their types.
VISIT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()),
        T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()),
        T.StructField("pay_product_ids", T.StringType()),
        T.StructField("city_id", T.LongType()),
    ]
)
VISIT_COLUMNS = [f.name for f in VISIT_SCHEMA.fields]

# Positions (from 0) of the numeric fields of a visit line.
VISIT_NUMERIC_FIELDS = [i for i, f in enumerate(VISIT_SCHEMA.fields) if isinstance(f.dataType, T.LongType)]

# Marker for "no click" in click_category_id / click_product_id.
NO_CLICK = -1
# Text marker for "no list" in the comma-list columns.
NO_LIST = "null"

CLICK, ORDER, PAY, NONE = "click", "order", "pay", "none"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_list(col: Column | str) -> Column:
    """True when a comma-list column holds a list: neither SQL null nor the text ``null``.

    The empty string is a list (of one empty entry)."""
    value = _c(col)
    return value.isNotNull() & (value != F.lit(NO_LIST))


def list_entries(col: Column | str) -> Column:
    """Entries of a comma-list column as untrimmed strings; null when there is no list."""
    return F.when(has_list(col), split_pieces(col, ","))


def is_click() -> Column:
    return F.col("click_category_id") != F.lit(NO_CLICK)


def action_of() -> Column:
    """The single action of a visit row: click, else order, else pay, else none."""
    return (
        F.when(is_click(), F.lit(CLICK))
        .when(has_list("order_category_ids"), F.lit(ORDER))
        .when(has_list("pay_category_ids"), F.lit(PAY))
        .otherwise(F.lit(NONE))
    )


def touched_categories(action: Column | str = "action") -> Column:
    """Categories a visit row touches under its action, as an array of text.

    A click touches its click category (decimal text); an order or payment
    touches every entry of its list, repeats and empty entries included.
    Rows whose action is none give null (so an explode emits nothing)."""
    act = _c(action)
    return (
        F.when(act == F.lit(CLICK), F.array(F.col("click_category_id").cast("string")))
        .when(act == F.lit(ORDER), split_pieces("order_category_ids", ","))
        .when(act == F.lit(PAY), split_pieces("pay_category_ids", ","))
    )


def non_negative_mod(col: Column | str, n: int) -> Column:
    """``col`` modulo ``n`` taken non-negative, as an int (a bucket number)."""
    return F.pmod(_c(col), F.lit(n)).cast("int")


def is_long_text(col: Column | str) -> Column:
    """True when the text is an optional sign and ASCII digits within 64-bit range.

    Only digits and signs may occur (so no spaces, which a cast would trim),
    and the cast must succeed (one leading sign, at least one digit, in
    range). No regular expression is involved."""
    value = _c(col)
    only_digits_and_signs = F.translate(value, "0123456789+-", "") == F.lit("")
    return F.coalesce(only_digits_and_signs & value.try_cast("bigint").isNotNull(), F.lit(False))
