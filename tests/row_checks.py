"""Comparing rows of Spark with those of another computation."""

import math


def normalise(value):
    """Rows, structs and lists as plain Python values for comparison."""
    if hasattr(value, "asDict"):
        return {k: normalise(v) for k, v in value.asDict().items()}
    if isinstance(value, dict):
        return {k: normalise(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [normalise(v) for v in value]
    if hasattr(value, "is_nan") or type(value).__name__ == "Decimal":
        return float(value)
    return value


def same(a, b, rel=1e-12) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k], rel) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y, rel) for x, y in zip(a, b))
    return a == b


def sort_key(row: dict):
    return tuple((v is None, str(v)) for v in row.values())


def assert_same_rows(spark_rows: list[dict], ref_rows: list[dict], rel=1e-12):
    assert len(spark_rows) == len(ref_rows), (len(spark_rows), len(ref_rows))
    left = sorted(spark_rows, key=sort_key)
    right = sorted(ref_rows, key=sort_key)
    for x, y in zip(left, right):
        assert same(x, y, rel), (x, y)
