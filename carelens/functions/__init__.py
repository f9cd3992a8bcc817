"""Column expressions shared by the operators."""

from carelens.functions.numeric import checked_int, exact_mean, round_half_away
from carelens.functions.text import parse_count, remove_white_space, strip_space_separators, strip_white_space

__all__ = [
    "checked_int",
    "exact_mean",
    "parse_count",
    "remove_white_space",
    "round_half_away",
    "strip_space_separators",
    "strip_white_space",
]
