"""Column expressions shared by the jobs: digests, validity, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The house-value model's input features, in signature order, and its target.
FEATURES = ["MedInc", "HouseAge", "AveRooms", "AveOccup"]
TARGET = "MedHouseVal"

# Reasons a row cannot be scored, in the order they are tested.
INVALID_REASONS = ["null_feature", "nan_feature", "infinite_feature", "negative_feature"]

TWO_POW_32 = 4294967296.0


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def seeded_digest(seed, salt: str, key) -> Column:
    """Hex md5 of ``'<seed>:<salt>:<key>'``, the key written in decimal.

    All randomness in the library derives from this digest, so a draw depends
    only on the seed and the row's key -- never on partitioning or row order.
    """
    if isinstance(seed, Column):
        prefix = F.concat(seed.cast("string"), F.lit(f":{salt}:"))
    else:
        prefix = F.lit(f"{seed}:{salt}:")
    return F.md5(F.concat(prefix, _c(key).cast("string")))


def unit_interval(digest: Column) -> Column:
    """The first 8 hex digits of a digest read as an integer over 2^32, in [0, 1)."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def seeded_uniform(seed, salt: str, key) -> Column:
    return unit_interval(seeded_digest(seed, salt, key))


def invalid_reason(cols) -> Column:
    """First failing rule over the columns, or null when all can be scored."""
    cols = [_c(c) for c in cols]

    def any_of(pred):
        out = pred(cols[0])
        for c in cols[1:]:
            out = out | pred(c)
        return out

    return (
        F.when(any_of(lambda c: c.isNull()), F.lit("null_feature"))
        .when(any_of(lambda c: F.isnan(c)), F.lit("nan_feature"))
        .when(any_of(lambda c: (c == float("inf")) | (c == float("-inf"))), F.lit("infinite_feature"))
        .when(any_of(lambda c: c < 0), F.lit("negative_feature"))
    )


def all_valid(cols) -> Column:
    """True when every column is non-null, finite and not negative."""
    return invalid_reason(cols).isNull()


def all_finite(cols) -> Column:
    """True when every column is a finite number, of either sign."""
    return F.forall(F.array(*[_c(c).cast("double") for c in cols]),
                    lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))


def normalize_name(col) -> Column:
    """Trimmed, lower-cased, inner spaces as '_' (null stays null)."""
    return F.regexp_replace(F.lower(F.trim(_c(col))), " ", "_")


def version_number(col) -> Column:
    """A registry version written as decimal text, as an integer ('10' > '9')."""
    return F.trim(_c(col).cast("string")).try_cast("int")


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone
    (days since the epoch from the instant's microseconds)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))
