"""Text and JSON forms of predictions and requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contextcast.functions.columns import FEATURES


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fixed_decimals(col, places: int) -> Column:
    """The value to exactly ``places`` decimals, rounded by the exact value of the double.

    1.0005 is stored as 1.000499999… and gives 1.000; an exact tie goes to the even
    digit, so 0.0625 gives 0.062. Null for a value that is not finite.
    """
    x = _c(col).cast("double")
    size, scale = F.abs(x), 10 ** places
    # Twice the scaled value, less the odd number at the tie: exact, since each half of
    # the double's digits times the scale fits a double.
    head = size.cast("float").cast("double")
    below = F.floor(size * scale)
    over = (head * (2 * scale) - (2 * below + 1).cast("double")) + (size - head) * (2 * scale)
    units = below + F.when((over > 0) | ((over == 0) & (below % 2 == 1)), 1).otherwise(0)
    whole = F.floor(units / scale).cast("string")
    text = F.concat(whole, F.lit("."), F.lpad((units % scale).cast("string"), places, "0")) if places else whole
    # What larger doubles have after the point is short enough for an exact decimal.
    exact = F.floor(size).cast("decimal(27,0)") + (size - F.floor(size)).cast("decimal(11,10)")
    large = F.bround(exact, places).cast(f"decimal(38,{places})").cast("string")
    text = F.when(size * scale < 2**52, text).when(size < float("inf"), large)
    return F.when(x < 0, F.concat(F.lit("-"), text)).otherwise(text)


def shortest_decimal(col) -> Column:
    """Shortest round-trip decimal with at least one fractional digit ("3.0",
    "8.3252"); the text 'null' for a null."""
    c = _c(col)
    plain = F.regexp_replace(c.cast("decimal(38,18)").cast("string"), r"0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    # Magnitudes a decimal(38,18) cannot hold fall back to the double's own text.
    text = F.when(c.cast("decimal(38,18)").isNotNull(), plain).otherwise(c.cast("string"))
    return F.coalesce(text, F.lit("null"))


def request_struct(features=FEATURES) -> Column:
    """A named struct of the features in order: the request record form."""
    return F.struct(*[F.col(f).cast("double").alias(f) for f in features])


def forecast_json(prediction) -> Column:
    """``{"forecast": n}`` for a prediction; SQL null for a null prediction
    (never ``{}``, which is what ``to_json`` would make of a null field)."""
    p = _c(prediction)
    return F.when(p.isNotNull(), F.to_json(F.struct(p.alias("forecast"))))
