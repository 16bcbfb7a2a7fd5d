"""Parsing and normalising the text codes of the delivered result files.

Ids arrive as ``2``, ``02`` or ``2.0``; circuit and party codes are zero
padded or not and sometimes end in a letter.  Every function here returns a
native Spark expression, so the work stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer id written as digits, optionally with leading zeros, a ".0" or white space around it.
INT_TEXT = r"^\s*[0-9]+(\.0)?\s*$"
# Numeric party codes: digits with an optional fractional part.
NUMERIC_TEXT = r"^[0-9]+(\.[0-9]*)?$"
# Vote types a polling table may report, after trimming and upper-casing.
VOTE_TYPES = ["POSITIVO", "BLANCO", "NULO", "IMPUGNADO", "RECURRIDO"]
# Spellings that mean one of the vote types above.
VOTE_TYPE_ALIASES = {"EN BLANCO": "BLANCO"}
# White space removed around codes and names: the characters of the regular-expression class \s.
WHITESPACE = " \t\n\x0b\f\r"
# The party code given to rows without a party (blank, void, contested votes).
NO_PARTY = "000000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove all leading and trailing white space (tabs and newlines too)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_int(c: Column | str, dtype: str = "int") -> Column:
    """Integer value of id text such as ``02`` or ``2.0``; null when it is not one or overflows."""
    # The cast itself ignores white space around the digits.
    return F.when(_col(c).rlike(INT_TEXT), F.substring_index(_col(c), ".", 1).try_cast(dtype))


def _fill(c: Column, width: int) -> Column:
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), F.lit("0"))


def pad_code(c: Column | str, width: int) -> Column:
    """Left-pad with zeros to ``width`` without ever truncating.

    A leading minus sign stays in front of the zeros: ``-5`` gives ``-00005``.
    """
    c = _col(c)
    signed = F.concat(F.lit("-"), _fill(F.substring(c, 2, 1 << 30), width - 1))
    return F.when(c.startswith("-"), signed).otherwise(_fill(c, width))


def circuit_code(c: Column | str, width: int = 6) -> Column:
    """Circuit code trimmed and padded to ``width``; ``12A`` gives ``00012A``."""
    return pad_code(strip(c), width)


def normalize_party_id(c: Column | str, width: int = 6) -> Column:
    """Party code: null is ``000000``; numeric text keeps its integer part, padded.

    ``135.0`` gives ``000135``, ``7.9`` gives ``000007``; other text such as
    ``12D`` is trimmed and kept.
    """
    return party_code(strip(c), width)


def party_code(t: Column | str, width: int = 6) -> Column:
    """``normalize_party_id`` of text without white space around it."""
    t = _col(t)
    # Integer part without leading zeros, for any number of digits.
    whole = F.ltrim(F.substring_index(t, ".", 1), F.lit("0"))
    return F.when(t.isNull(), F.lit(NO_PARTY)).when(t.rlike(NUMERIC_TEXT), _fill(whole, width)).otherwise(t)


def normalize_vote_type(c: Column | str) -> Column:
    """Trimmed, upper-cased vote type with aliases resolved (``EN BLANCO`` is ``BLANCO``)."""
    return resolve_vote_type(F.upper(strip(c)))


def resolve_vote_type(t: Column | str) -> Column:
    """The vote type that trimmed, upper-cased text means."""
    out = t = _col(t)
    for alias, target in VOTE_TYPE_ALIASES.items():
        out = F.when(t == F.lit(alias), F.lit(target)).otherwise(out)
    return out


def is_known_vote_type(c: Column | str) -> Column:
    return _col(c).isin(VOTE_TYPES)
