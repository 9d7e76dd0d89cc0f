"""Invoice time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice times come as ISO text (`yyyy-MM-dd HH:mm:ss`, naive and meaning UTC, or with a
# `T` and a `±hh:mm` offset), or as month-first slash dates. Spark's timestamp cast reads
# both ISO forms; the slash form needs a pattern. The pattern without seconds comes first:
# an optional section doubles the cost of every parse, and exports rarely carry seconds.
SLASH_PATTERNS = ("M/d/yyyy H:mm", "M/d/yyyy H:mm:ss")


def parse_utc_timestamp(col: Column, patterns: tuple[str, ...] = SLASH_PATTERNS,
                        strict: bool = True) -> Column:
    """Parse text to a UTC instant (the session zone must be UTC for naive text).

    Each row tries the ISO cast, then each pattern in order. With `strict`, text that no form
    reads stops the job with an error naming the text; a null stays null.
    """
    text = col.cast("string")
    # The cast alone would read a bare time as a moment of the current day.
    dated = F.when(text.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), text)
    parsed = F.coalesce(dated.try_cast("timestamp"),
                        *[F.try_to_timestamp(text, F.lit(p)) for p in patterns])
    if not strict:
        return parsed
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("Unparseable invoice time: "), text))
                  ).otherwise(parsed)
