"""Order-insensitive comparison of result rows with float tolerance."""

from __future__ import annotations

import math


def _key(row):
    return tuple((v is None, str(type(v)), round(v, 4) if isinstance(v, float) and
                  not math.isnan(v) else str(v)) for v in row)


def _same_value(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same_value(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, want) -> bool:
    got = sorted((tuple(r) for r in got), key=_key)
    want = sorted((tuple(r) for r in want), key=_key)
    if len(got) != len(want):
        return False
    return all(len(a) == len(b) and all(_same_value(x, y) for x, y in zip(a, b))
               for a, b in zip(got, want))


def same_order(got, want) -> bool:
    got, want = [tuple(r) for r in got], [tuple(r) for r in want]
    return len(got) == len(want) and all(
        all(_same_value(x, y) for x, y in zip(a, b)) for a, b in zip(got, want))
