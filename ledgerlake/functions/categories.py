"""Keyword categories of products."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category rules in priority order: the first rule with a keyword that occurs in the
# description, as a case-sensitive substring, names the category.
CATEGORY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Ropa y Accesorios", ("SHIRT", "BAG", "NECKLACE")),
    ("Electrónica", ("PHONE", "CABLE", "USB")),
    ("Deportes", ("BALL", "BIKE", "SPORT")),
    ("Papelería", ("PAPER", "PEN", "PENCIL")),
)
# Category of descriptions no rule matches, null and '' included.
DEFAULT_CATEGORY = "Hogar y Decoración"


def categorize(description: Column, rules=CATEGORY_RULES, default: str = DEFAULT_CATEGORY) -> Column:
    """Category of a description by the first matching rule; substrings, so OPENER is stationery."""
    expr = None
    for category, words in rules:
        hit = None
        for word in words:
            cond = description.contains(word)
            hit = cond if hit is None else (hit | cond)
        expr = F.when(hit, F.lit(category)) if expr is None else expr.when(hit, F.lit(category))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
