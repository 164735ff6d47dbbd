"""Column expressions for event lists, product lists and monetary amounts.

A product list is ``item,item,...`` and an item is ``Category;Name;Quantity;Amount;``. Amounts use
exact decimals throughout, so totals do not depend on the order in which tasks sum them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    lit,
    regexp_replace,
    split,
    when,
)

from touchledger.functions.text import (
    SPACE_PATTERN,
    WHITESPACE,
    strip_or_empty,
    escape_regex,
    strip,
    parse_integer,
)

AMOUNT_TYPE = "decimal(18,6)"
MONEY_TYPE = "decimal(28,6)"

_NUMBER_PATTERN = rf"\A{SPACE_PATTERN}*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{SPACE_PATTERN}*+\z"
# Values like 0e99 and 1e-99999 are effectively zero, but a decimal cast rejects the former and
# takes minutes on the latter.
_ZERO_OR_UNDERFLOW_PATTERN = r"\A(?:[+-]?[0.]++[eE].*|[^eE]*+[eE]-0*+[0-9]{5,})"


def has_event(event_list: Column, code: str) -> Column:
    """Check whether any stripped, comma-separated event code equals ``code``; never null."""
    if not code or "," in code or code != code.strip(WHITESPACE):
        return lit(False)
    code_pattern = (
        rf"(?<![^,]){SPACE_PATTERN}*+{escape_regex(code)}{SPACE_PATTERN}*+(?![^,])"
    )
    return coalesce(
        event_list.contains(code) & event_list.rlike(code_pattern), lit(False)
    )


def items(product_list: Column | str) -> Column:
    """Split a product list into items, including blank ones. Commas cannot be escaped."""
    return split(product_list, ",")


def _item_field(item: Column, index: int) -> Column:
    return get(split(item, ";"), index)


def item_amount(item: Column, revenue_index: int) -> Column:
    """Parse an item's line total to six places; null unless it is a decimal number below 10^12."""
    raw_amount = _item_field(item, revenue_index)
    normalized_amount = regexp_replace(
        strip(raw_amount), _ZERO_OR_UNDERFLOW_PATTERN, "0"
    )
    return when(
        raw_amount.rlike(_NUMBER_PATTERN), normalized_amount.try_cast(AMOUNT_TYPE)
    )


def item_columns(item: Column, revenue_index: int) -> dict[str, Column]:
    """Parse an item into category, product, quantity and amount columns."""
    return {
        "category": strip_or_empty(_item_field(item, 0)),
        "product": strip_or_empty(_item_field(item, 1)),
        "quantity": parse_integer(_item_field(item, 2), "int"),
        "amount": item_amount(item, revenue_index),
    }


def zero_money() -> Column:
    """Return a zero literal of type ``MONEY_TYPE``."""
    return lit(0).cast(MONEY_TYPE)


def sum_item_amounts(product_list: Column | str, revenue_index: int) -> Column:
    """Sum a product list's parseable amounts without exploding it; null if the list is null."""

    def add_item_amount(subtotal: Column, item: Column) -> Column:
        return coalesce(
            (subtotal + item_amount(item, revenue_index)).cast(MONEY_TYPE), subtotal
        )

    return aggregate(items(product_list), zero_money(), add_item_amount)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum of ``amount`` over rows matching ``where``, or 0 if there are none."""
    if where is not None:
        amount = when(where, col(amount) if isinstance(amount, str) else amount)
    return coalesce(F.sum(amount), zero_money())


def round_to_cents(amount: Column | str) -> Column:
    """Round an exact amount to two decimal places, with ties rounded away from zero."""
    return F.round(amount, 2)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since decimal division would keep only six decimal places."""
    return numerator.cast("double") / denominator.cast("double")
