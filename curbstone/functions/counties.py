"""Normalization of the county column, which contains dozens of spellings for five counties."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invalid values that do not identify a county.
JUNK_CODES = ("STX", "NULL", "108", "P", "A", "F", "RICHM", "ABX")

# Spelling variants by county code, in the order in which the legacy normalization replaces them.
LEGACY_SPELLINGS = {
    "K": ("King", "kings", "KINGS", "K F", "KING", "Ks"),
    "Q": ("Qns", "QN", "QNS", "Qunees"),
    "B": ("Bronx", "BX", "Bron", "BK"),
    "R": ("Rich", "RICH"),
    "NY": ("MN",),
}

# The legacy rules map Kings to K in two steps (Kings -> Ks -> K); exact matching needs an explicit entry.
SPELLINGS = {**LEGACY_SPELLINGS, "K": (*LEGACY_SPELLINGS["K"], "Kings")}


def is_valid_county(value: Column, junk: Sequence[str] = JUNK_CODES) -> Column:
    """Return true if ``value`` is neither null nor one of the invalid codes in ``junk``."""
    return value.isNotNull() & ~value.isin(list(junk))


def clean_county(
    value: Column,
    spellings: Mapping[str, Sequence[str]] = SPELLINGS,
    junk: Sequence[str] = JUNK_CODES,
) -> Column:
    """Map known spellings to their county code and invalid codes to null, leaving other values unchanged."""
    county = F.when(value.isin(list(junk)), None)
    for code, variants in spellings.items():
        county = county.when(value.isin(list(variants)), code)
    return county.otherwise(value)


def legacy_county(value: Column) -> Column:
    """Normalize the county by applying the legacy substring replacements in sequence.

    This produces spurious categories, such as ``QS`` for ``QNS`` and ``Rmond`` for ``Richmond``.
    """
    county = F.when(is_valid_county(value), value)
    for code, variants in LEGACY_SPELLINGS.items():
        for variant in variants:
            county = F.replace(county, F.lit(variant), F.lit(code))
    return county
