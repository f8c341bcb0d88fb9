"""Column expressions used across the library."""

from octaspace.functions.keys import (
    MAX_DEPTH,
    cell_parent,
    child_digit,
    finite,
    all_finite,
    narrow,
    octal_digits,
    parity_key,
    zkey,
)

__all__ = [
    "MAX_DEPTH",
    "cell_parent",
    "child_digit",
    "finite",
    "all_finite",
    "narrow",
    "octal_digits",
    "parity_key",
    "zkey",
]
