"""Numeric predicates and conversions: prices, customer ids, quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer id given to guest lines, which have no customer.
GUEST_ID = -1


def is_missing(col: Column, is_double: bool = True) -> Column:
    """Null, or NaN for a floating-point column."""
    return (col.isNull() | F.isnan(col)) if is_double else col.isNull()


def is_valid_price(col: Column) -> Column:
    """Price above zero. Null and NaN are not valid (NaN compares above every number in Spark)."""
    return F.coalesce((col > 0) & ~F.isnan(col), F.lit(False))


def price_class(col: Column) -> Column:
    """Kind of bad price: 'null', 'not_a_number', 'zero', 'negative'; null for a valid price."""
    return (F.when(col.isNull(), F.lit("null"))
            .when(F.isnan(col), F.lit("not_a_number"))
            .when(col == 0, F.lit("zero"))
            .when(col < 0, F.lit("negative")))


def customer_key(col: Column) -> Column:
    """Integral customer id, truncated from the raw number; guests (null or NaN) get -1.

    Text such as '17850.0' is read through double first, so it stays a registered customer.
    """
    as_double = col.cast("double")
    return F.when(is_missing(as_double), F.lit(GUEST_ID).cast("long")).otherwise(as_double.cast("long"))


def is_guest(col: Column) -> Column:
    """The line has no customer."""
    return is_missing(col.cast("double"))


def is_return(quantity: Column) -> Column:
    """Return line: quantity zero or below; a null quantity is not a return."""
    return F.coalesce(quantity <= 0, F.lit(False))
