"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash that falls into a fixed fraction of the hash
range, and at least the 16 smallest, so short texts keep all of theirs. Its size
follows the text, so the share of one text found in another can be estimated even
when one is far longer, and the sketch of two texts together is the merge of
their sketches. Two sketches are compared over the hashes that both would keep.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contextcast.llm.common import let, words

SHINGLE_WORDS = 5
KEPT_FRACTION = 1 / 8
LEAST_KEPT = 16


def _limit(fraction: float) -> Column:
    """Signed hashes below this make up ``fraction`` of all."""
    return F.lit(min(int(-(2**63) + fraction * 2**64), 2**63 - 1)).cast("long")


def _scaled(hashes: Column, fraction: float) -> Column:
    smallest_first = F.sort_array(F.array_distinct(hashes))
    return let(smallest_first, lambda h: F.filter(
        h, lambda x, i: (x < _limit(fraction)) | (i < LEAST_KEPT)))


def _shared(a: Column, b: Column, fraction: float, measure) -> Column:
    """``measure`` of the parts of two sketches up to where both are complete."""
    def reach(s: Column) -> Column:
        return F.when(F.size(s) < LEAST_KEPT, F.lit(2**63 - 1)).otherwise(
            F.greatest(_limit(fraction) - 1, F.element_at(s, -1)))

    def cut(top: Column) -> Column:
        x, y = (F.filter(s, lambda h: h <= top) for s in (a, b))
        return F.struct(F.size(x).alias("a"), F.size(y).alias("b"), F.size(F.array_intersect(x, y)).alias("both"))

    return let(let(F.least(reach(a), reach(b)), cut), measure)


def sketch(text: Column, shingle: int = SHINGLE_WORDS, fraction: float = KEPT_FRACTION) -> Column:
    """The sorted kept hashes of ``text``.

    A text of fewer words than a shingle has one shingle, all its words. A null,
    empty or blank text has an empty sketch. Equal texts have equal sketches.
    """
    def hashes(w: Column) -> Column:
        count = F.size(w)
        starts = F.when(count >= shingle, F.sequence(F.lit(1), count - shingle + 1))
        long = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + (j - 1)) for j in range(shingle)]))
        return F.when(count >= shingle, long).when(
            count > 0, F.array(F.xxhash64(F.array_join(w, " ")))).otherwise(F.expr("cast(array() as array<bigint>)"))

    return let(let(words(text), hashes), lambda h: _scaled(h, fraction))


def merge(a: Column, b: Column, fraction: float = KEPT_FRACTION) -> Column:
    """The sketch of two texts' shingles together."""
    return _scaled(F.concat(a, b), fraction)


def containment(a: Column, b: Column, fraction: float = KEPT_FRACTION) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has; 1 if ``a`` has none."""
    return _shared(a, b, fraction, lambda n: F.coalesce(F.try_divide(n["both"], n["a"]), F.lit(1.0)))


def likeness(a: Column, b: Column, fraction: float = KEPT_FRACTION) -> Column:
    """Estimated share of common shingles among all of both texts; 1 if both have none."""
    return _shared(a, b, fraction, lambda n: F.coalesce(
        F.try_divide(n["both"], n["a"] + n["b"] - n["both"]), F.lit(1.0)))


def fingerprint(hashes: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits per hash, comma-separated, smallest hash first."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), ",")
