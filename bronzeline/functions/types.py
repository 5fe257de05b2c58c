"""Types that hold the values of several schema versions."""

from __future__ import annotations

from pyspark.sql import types as T

# Each type's values fit the later ones.
_WHOLE = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]
_REAL = [T.FloatType(), T.DoubleType()]


def wider_type(a: T.DataType, b: T.DataType, what: str) -> T.DataType:
    """The narrowest type that holds values of both; ``what`` names the field if there is none."""
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    for order in (_WHOLE, _REAL):
        if a in order and b in order:
            return max(a, b, key=order.index)
    if a in _WHOLE + _REAL and b in _WHOLE + _REAL:
        return T.DoubleType()
    if isinstance(a, T.DecimalType) and isinstance(b, T.DecimalType):
        scale = max(a.scale, b.scale)
        digits = max(a.precision - a.scale, b.precision - b.scale) + scale
        if digits <= 38:
            return T.DecimalType(digits, scale)
    raise ValueError(f"{what} changes from {a.simpleString()} to {b.simpleString()} between schema versions")
