"""Column expressions shared by every job: code parsing, names, numbers, maps."""

from urna.functions.codes import (
    circuit_code,
    normalize_party_id,
    normalize_vote_type,
    pad_code,
    parse_int,
    strip,
)

__all__ = [
    "circuit_code",
    "normalize_party_id",
    "normalize_vote_type",
    "pad_code",
    "parse_int",
    "strip",
]
