"""List text codec: arrays of strings as bracketed, single-quoted text.

`['Aurel GP', 'Brava Works']` is the interchange form of a standings list
column; an empty list is `[]`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_list_text(arr: Column | str) -> Column:
    """Render an array<string> as `['a', 'b']`; null stays null."""
    a = _col(arr)
    quoted = F.transform(a, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.when(a.isNotNull(), F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]")))


def parse_list_text(text: Column | str) -> Column:
    """Parse `['a', 'b']` back into an array<string>; `[]` gives an empty array, other text null."""
    t = F.trim(_col(text))
    # The outer quotes go once; a name may end in an apostrophe of its own.
    inner = F.regexp_extract(t, r"(?s)^\[\s*'(.*)'\s*\]$", 1)
    return (F.when(t.rlike(r"^\[\s*\]$"), F.array().cast("array<string>"))
            .when(t.rlike(r"(?s)^\[\s*'.*'\s*\]$"), F.split(inner, r"',\s*'")))
