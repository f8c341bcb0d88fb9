"""Octree cell keys as built-in Spark expressions.

A cell key at depth ``d`` is a string of ``d`` digits ``0``-``7``, coarsest
level first; the root is the empty string. Two digit rules are used:

* ``zkey`` (Z-order key): take ``g = trunc(c * 2^d)`` as a 64-bit integer per
  axis and read its bits ``d-1`` down to ``0``. Values ``>= 1`` wrap (only the
  low bits survive) and negative values read two's-complement bits.
* ``parity_key`` (refinement key): digit ``j`` is the parity of
  ``trunc(c * 2^j)``, i.e. bit 0 of the depth-``j`` grid coordinate. For
  non-negative coordinates it equals ``zkey``; for negative ones it equals the
  ``zkey`` of ``abs(c)``, which is how splitting a parent into children
  behaves.

All expressions are JVM-side and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Deepest level that a build may be asked for.
MAX_DEPTH = 30
# Longest key: a bottom-up build of MAX_DEPTH levels files points one level deeper.
KEY_DEPTH = MAX_DEPTH + 1

_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c) -> Column:
    """True when ``c`` is non-null and neither NaN nor infinite.

    Spark orders NaN above every number, so ``abs(c) < inf`` is false for NaN
    and for infinities, and null for null (treated as false by filters).
    """
    c = _col(c)
    return F.coalesce(F.abs(c) < F.lit(_INF), F.lit(False))


def all_finite(x="x", y="y", z="z") -> Column:
    return finite(x) & finite(y) & finite(z)


def narrow(c) -> Column:
    """Round a double to the nearest 32-bit float (ties to even) and widen it back."""
    return _col(c).cast("float").cast("double")


def octal_digits(n) -> Column:
    """Number of base-8 digits of a non-negative count; 0 for 0.

    This is the depth bound estimated from a point count: ``8^(L-1) <= n < 8^L``.
    """
    n = _col(n).cast("long")
    return F.when(n <= 0, F.lit(0)).otherwise(F.length(F.conv(n.cast("string"), 10, 8))).cast("int")


def _grid(c: Column, depth) -> Column:
    """The low ``depth`` bits of trunc(c * 2^depth), with its sign, as a long.

    ``depth`` is an int or an integer column. Whole units of ``c`` only reach
    higher bits, so they are left out and any finite coordinate fits a long.
    """
    if isinstance(depth, int):
        scale = F.lit(float(2**depth))
    else:
        scale = F.pow(F.lit(2.0), depth)
    return ((c % F.lit(1.0)) * scale).cast("long")


def _bit(g: Column, pos) -> Column:
    """Bit ``pos`` (0 = lowest) of a long, two's complement for negatives."""
    if isinstance(pos, int):
        return F.shiftright(g, pos).bitwiseAND(F.lit(1))
    return F.getbit(g, pos).cast("int")


def zkey(x="x", y="y", z="z", depth=6) -> Column:
    """Z-order key of depth ``depth`` as a single column expression, digit by digit.

    Digit ``i`` (1-based) is ``bx + 2*by + 4*bz`` where ``bx`` is bit
    ``depth - i`` of ``trunc(x * 2^depth)`` read as a 64-bit two's complement
    integer, likewise for y and z. Depth 0 gives ``''``. ``depth`` is an int
    or an integer column. For data-sized inputs prefer ``add_zkey``, whose
    generated code stays small at any depth.
    """
    x, y, z = _col(x), _col(y), _col(z)
    if isinstance(depth, int):
        if not 0 <= depth <= KEY_DEPTH:
            raise ValueError(f"depth must be in 0..{KEY_DEPTH}, got {depth}")
        if depth == 0:
            return F.lit("")
        gx, gy, gz = _grid(x, depth), _grid(y, depth), _grid(z, depth)
        digits = []
        for i in range(1, depth + 1):
            pos = depth - i
            digits.append((_bit(gx, pos) + _bit(gy, pos) * 2 + _bit(gz, pos) * 4).cast("string"))
        return F.concat(*digits)
    depth = _col(depth).cast("int")
    gx, gy, gz = _grid(x, depth), _grid(y, depth), _grid(z, depth)
    digits = []
    for i in range(1, KEY_DEPTH + 1):
        pos = depth - F.lit(i)
        d = _bit(gx, pos) + _bit(gy, pos) * 2 + _bit(gz, pos) * 4
        digits.append(F.when(F.lit(i) <= depth, d.cast("string")))
    # concat_ws skips the nulls of levels below the row's depth.
    return F.when(depth.isNotNull(), F.concat_ws("", *digits))


# Bit spreading ("part1by2") of a 21-bit integer so that three of them
# interleave into one 63-bit Morton code: (shift, mask) steps.
_SPREAD = (
    (32, 0x1F00000000FFFF),
    (16, 0x1F0000FF0000FF),
    (8, 0x100F00F00F00F00F),
    (4, 0x10C30C30C30C30C3),
    (2, 0x1249249249249249),
)
_HALF = 21  # octal digits per 63-bit Morton code


def _mask(n) -> Column:
    """(2^n - 1) as a long; ``n`` an int or an integer column (0..21)."""
    if isinstance(n, int):
        return F.lit((1 << n) - 1)
    return F.pow(F.lit(2.0), n).cast("long") - F.lit(1)


def add_zkey(df: DataFrame, out: str, depth=6, x="x", y="y", z="z", absolute: bool = False, first: int = KEY_DEPTH) -> DataFrame:
    """Add column ``out``: the Z-order key of depth ``depth`` (an int, or the
    name of an integer column giving each row's depth, 0..31), cut to its
    ``first`` digits (1..31), which alone are then computed.

    Same digits as ``zkey`` (with ``absolute=True``, of ``abs`` of each
    coordinate, which is the refinement key). The key is the Morton code of
    the three grid coordinates written in octal: bits are spread with fixed
    shift-and-mask steps, 21 digits per 63-bit code and two codes for deeper
    keys. Each step is its own projection, so the generated code stays small
    and JIT-compiled at any depth.
    """
    cols = df.columns
    var = not isinstance(depth, int)
    if not var and not 0 <= depth <= KEY_DEPTH:
        raise ValueError(f"depth must be in 0..{KEY_DEPTH}, got {depth}")
    if not var and depth == 0:
        return df.withColumn(out, F.lit(""))
    coords = {"x": _col(x), "y": _col(y), "z": _col(z)}
    if var:
        # A per-row depth d: move the d grid bits to the top of a 31-level
        # grid, build the fixed 31-digit code and keep its first d digits, so
        # the generated code is the same as for a constant depth.
        row_d = F.col(depth).cast("int")
        lift = F.pow(F.lit(2.0), F.lit(KEY_DEPTH) - row_d).cast("long")
        grids = {f"__g{a}": _grid(F.abs(c) if absolute else c, row_d) * lift for a, c in coords.items()}
        full = KEY_DEPTH
    else:
        full = depth
        grids = {f"__g{a}": _grid(F.abs(c) if absolute else c, full) for a, c in coords.items()}
    d = min(first, full)
    if d < full:
        grids = {name: F.shiftright(g, full - d) for name, g in grids.items()}
    step = df.withColumns(grids)
    halves = [(0, min(d, _HALF))] + ([(_HALF, d - _HALF)] if d > _HALF else [])
    parts = []
    for h, (shift, n) in enumerate(halves):
        step = step.withColumns(
            {f"__v{a}{h}": F.shiftright(F.col(f"__g{a}"), shift).bitwiseAND(_mask(n)) for a in "xyz"}
        )
        for sh, m in _SPREAD:
            step = step.withColumns(
                {
                    f"__v{a}{h}": F.shiftleft(F.col(f"__v{a}{h}"), sh).bitwiseOR(F.col(f"__v{a}{h}")).bitwiseAND(F.lit(m))
                    for a in "xyz"
                }
            )
        code = (
            F.col(f"__vx{h}")
            .bitwiseOR(F.shiftleft(F.col(f"__vy{h}"), 1))
            .bitwiseOR(F.shiftleft(F.col(f"__vz{h}"), 2))
        )
        parts.append(F.lpad(F.conv(code.cast("string"), 10, 8), F.lit(n), "0"))
    key = parts[0] if len(parts) == 1 else F.concat(parts[1], parts[0])
    if var:
        key = F.when(row_d >= 0, F.left(key, row_d))
    return step.select(*[F.col(c) for c in cols if c != out], key.alias(out))


def child_digit(x="x", y="y", z="z", level=1) -> Column:
    """Digit of level ``level`` (1-based) by refinement: parity of ``trunc(c * 2^level)`` per axis.

    ``level`` is an int or an integer column. ``g & 1`` equals ``abs(g) mod 2``
    for two's-complement longs, so negative coordinates behave like their
    absolute values.
    """
    x, y, z = _col(x), _col(y), _col(z)
    if not isinstance(level, int):
        level = _col(level)
    bx = _grid(x, level).bitwiseAND(F.lit(1))
    by = _grid(y, level).bitwiseAND(F.lit(1))
    bz = _grid(z, level).bitwiseAND(F.lit(1))
    return bx + by * 2 + bz * 4


def parity_key(x="x", y="y", z="z", depth=6) -> Column:
    """Refinement key of depth ``depth``: digits ``child_digit(1) .. child_digit(depth)``.

    Equal to ``zkey(abs(x), abs(y), abs(z), depth)``, which is how it is
    computed (``add_zkey(..., absolute=True)`` on data-sized inputs).
    """
    return zkey(F.abs(_col(x)), F.abs(_col(y)), F.abs(_col(z)), depth)


def cell_parent(cell="cube") -> Column:
    """Parent key: the key without its last digit; null for the root ``''``."""
    c = _col(cell)
    return F.when(F.length(c) > 0, F.left(c, F.length(c) - 1))
