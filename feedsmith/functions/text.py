"""Text expressions: missing-value tokens, title case and the location label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsmith.schemas import NULL_TOKENS

# A run of Unicode letters, or a run of anything else.
_RUNS = r"\p{L}+|\P{L}+"
_STARTS_WITH_LETTER = r"^\p{L}"
# Text made of letters and spaces only, where initcap already gives the result.
_LETTERS_AND_SPACES = r"^[\p{L} ]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str) -> Column:
    """Null when the value is empty or exactly one of the missing-value tokens."""
    c = _col(c)
    return F.when((c == F.lit("")) | c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every maximal run of letters and lower-case
    the rest of the run; every other character stays as it is and in place.

    ``pare-pare`` -> ``Pare-Pare``, ``ka'lo`` -> ``Ka'Lo``, ``14th`` -> ``14Th``.
    Spark's ``initcap`` only breaks words at spaces, so it is used directly
    for text of letters and spaces (most place names); other text is cut into
    letter and non-letter runs and each letter run is capitalised.
    """
    c = _col(c)
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 0)
    titled = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(_STARTS_WITH_LETTER),
            F.concat(F.upper(F.substr(r, F.lit(1), F.lit(1))), F.lower(F.substr(r, F.lit(2)))),
        ).otherwise(r),
    )
    return F.when(c.rlike(_LETTERS_AND_SPACES), F.initcap(c)).otherwise(F.array_join(titled, ""))


def location(province: Column | str, city: Column | str) -> Column:
    """``'Province, City'``; null when either part is null (``concat`` semantics)."""
    return F.concat(_col(province), F.lit(", "), _col(city))
