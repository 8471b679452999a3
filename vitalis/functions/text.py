"""Text cleaning for journal answers and food names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_of

# Characters kept in a display food name besides ASCII letters and white space.
FOOD_NAME_EXTRA_LETTERS = "ñÑáéíóúÁÉÍÓÚ"


def standardize_answer(c) -> Column:
    """Free-text habit answer to ``Yes``, ``No`` or an empty string.

    Case-insensitive and untrimmed: a ``yes`` prefix or exactly ``true`` is Yes,
    a ``no`` prefix or exactly ``false`` is No (so ``none`` and ``not sure`` are
    No); anything else, NULL included, is the empty string.
    """
    low = F.lower(col_of(c))
    return (
        F.when(low.startswith("yes") | (low == "true"), F.lit("Yes"))
        .when(low.startswith("no") | (low == "false"), F.lit("No"))
        .otherwise(F.lit(""))
    )


def yes_no(c) -> Column:
    """Boolean answer to ``Yes`` / ``No``; NULL stays NULL."""
    c = col_of(c)
    return F.when(c, F.lit("Yes")).when(~c, F.lit("No"))


def clean_food_name(c) -> Column:
    """Display name of a logged food.

    Cut at the first comma; if `` - `` occurs take the text between the first and
    second `` - `` (the food after a brand); keep only ASCII letters, the listed
    accented letters and white space; upper-case the first character and
    lower-case the rest.  Nothing is trimmed.
    """
    c = col_of(c)
    head = F.substring_index(c, ",", 1)
    segment = F.when(F.instr(head, " - ") > 0, F.split_part(head, F.lit(" - "), F.lit(2))).otherwise(head)
    kept = F.regexp_replace(segment, f"(?U)[^A-Za-z{FOOD_NAME_EXTRA_LETTERS}\\s]", "")
    return F.concat(F.upper(kept.substr(F.lit(1), F.lit(1))), F.lower(kept.substr(F.lit(2), F.length(kept))))
