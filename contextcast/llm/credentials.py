"""Find credentials in text: known forms, and long tokens that pass a randomness test battery.

Three kinds follow fixed forms: an assignment to a password-like name, a cloud
access key and a long hexadecimal run. The fourth kind, ``random``, needs no
name beside it. Every other token of 20 or more encoding characters is tested,
unless it is a plain number or all lower-case letters, which keys are not:

* the encoding (decimal, hexadecimal, base32 or base64) is inferred from its characters,
* a chi-squared test compares the counts of its symbols with a uniform alphabet,
* a runs test counts the changes between the two parts of the alphabet, such as cases,
* a serial-correlation test compares each symbol with the next.

The three deviations are combined into one distance from a random key. Ordinary
text moves away from uniform in proportion to its length, so the distance is
held against what ordinary text of that length would show. Only tokens nearer to
a random key than to ordinary text can be reported.

How sure that is grows with every symbol: the evidence compares the probability
of the token as a random key with that as words, paths and identifiers. Ordinary
text reaches b bits of evidence with a probability of 2^-b at most, whatever the
length, so a few keys stand out among very many ordinary tokens. The
Benjamini-Hochberg rule over all tested tokens of the corpus sets the evidence
from which a token is reported.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contextcast.llm.common import let, read, with_columns

NAME = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
ASSIGN = NAME + r"""\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")
MIN_TOKEN = 20

#: Encodings by name: the two parts of the alphabet between which random text changes often.
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
ALPHABETS = {"hex": (DIGITS, "abcdef"), "base32": (UPPER, "234567"),
             "base64": (UPPER + DIGITS + "+/", LOWER)}
#: Chance that two symbols of ordinary text in an encoding's alphabet are equal.
COINCIDENCE = {"hex": 0.12, "base32": 0.065, "base64": 0.065}
#: How often each sort of symbol follows another in ordinary long tokens, and how often each letter occurs
#: there, in percent; rounded from the paths and identifiers of Python's standard library. Tokens start as after a mark.
SORTS = {"upper": UPPER, "digit": DIGITS, "mark": "+/", "lower": LOWER}
FOLLOWS = {"upper": (0.50, 0.04, 0.06, 0.40), "digit": (0.04, 0.66, 0.16, 0.14),
           "mark": (0.12, 0.08, 0.04, 0.76), "lower": (0.03, 0.015, 0.105, 0.85)}
LETTERS = dict(zip(LOWER, (8, 1.6, 3.6, 3.8, 12, 1.8, 2, 3, 7.5, 0.4, 0.8, 4.5, 2.8, 7, 7, 2.6, 0.3, 7, 7, 8, 3.3, 1.2,
                           1.3, 0.5, 1.5, 0.4)))
#: Evidence is counted in whole bits up to this many.
TOP_BITS = 400


def _located(text: Column, pattern: str, kind: int) -> Column:
    """All leftmost non-overlapping matches with their code-point positions.

    The pieces between matches and the matches themselves alternate, so their
    running length gives every start.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.expr(
        "cast(array() as array<struct<start:int,kind:int,end:int,hit:string>>)").alias("spans"))

    def step(acc: Column, part: Column) -> Column:
        begin = acc["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        part["hit"].alias("hit"))
        return F.struct(end.alias("at"), F.when(
            part["hit"].isNotNull(), F.concat(acc["spans"], F.array(span))
        ).otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(parts, start, step, lambda acc: acc["spans"])


def _when_present(text: Column, test: str, spans: Column) -> Column:
    """``spans`` only for texts that match ``test``; most texts need no further work."""
    return F.when(text.rlike(test), spans).otherwise(
        F.expr("cast(array() as array<struct<start:int,kind:int,end:int,hit:string>>)"))


def _length(span: Column) -> Column:
    return span["end"] - span["start"]


def known_spans(text: Column) -> Column:
    """Spans of the three fixed forms, as an array of (start, kind, end, hit)."""
    assign = F.filter(_located(text, ASSIGN, 0),
                      lambda s: F.length(F.regexp_extract(s["hit"], ASSIGN, 1)) >= 6)
    # A long run contains a short one, so only runs that are long enough are looked for.
    access = _located(text, "AKIA[A-Z0-9]{16,}", 1)
    hexes = _located(text, "[0-9a-f]{24,}", 2)
    return F.concat(_when_present(text, NAME, assign),
                    _when_present(text, "AKIA[A-Z0-9]{16}", access),
                    _when_present(text, "[0-9a-f]{24}", hexes))


def token_spans(text: Column, min_token: int = MIN_TOKEN) -> Column:
    """Long encoding-like tokens that may be keys, with the evidence for it in bits.

    Plain numbers and tokens without a digit or capital are left out.
    """
    pattern = "[A-Za-z0-9+/_-]{%d,}={0,2}" % min_token
    located = _when_present(text, "[A-Za-z0-9+/_-]{%d}" % min_token, _located(text, pattern, 3))
    possible = F.filter(located, lambda s: s["hit"].rlike("[A-Z]|[0-9].*[a-z]|[a-z].*[0-9]"))
    return F.transform(possible, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
        F.when(margin(s["hit"]) > 0, evidence(s["hit"])).otherwise(F.lit(0.0)).alias("evidence")))


def _body(token: Column) -> Column:
    return F.translate(F.regexp_replace(token, "=+$", ""), "-_", "+/")


def evidence(token: Column) -> Column:
    """How many bits more likely ``token`` is as a random key than as ordinary text."""
    symbols = "".join(SORTS.values())
    sizes, total = [len(v) for v in SORTS.values()], sum(LETTERS.values())
    own = [math.log2(LETTERS[c.lower()] / total if c.isalpha() else 0.1 if c.isdigit() else 0.5) for c in symbols]
    sort_of = [i for i, size in enumerate(sizes) for _ in range(size)]
    costs = F.array(*[F.lit(-math.log2(row[k]) - o) for row in FOLLOWS.values() for k, o in zip(sort_of, own)])
    sorts = F.array(*[F.lit(k) for k in sort_of])

    def measured(body: Column) -> Column:
        start = F.struct(F.lit(list(SORTS).index("mark")).alias("sort"), F.lit(0.0).alias("bits"))

        def step(a: Column, c: Column) -> Column:
            at = F.instr(F.lit(symbols), c) - 1
            return F.struct(F.get(sorts, at).alias("sort"), (a["bits"] + F.get(costs, a["sort"] * len(symbols) + at)).alias("bits"))

        per_symbol = F.when(F.lower(body).rlike("^[0-9a-f]+$"), 4).when(body.rlike("^[A-Z2-7]+$"), 5).otherwise(6)
        ordinary = F.aggregate(F.array_remove(F.split(body, ""), ""), start, step, lambda a: a["bits"])
        return ordinary - per_symbol * F.length(body) - math.log2(len(ALPHABETS))

    return let(_body(token), measured)


def margin(token: Column) -> Column:
    """How many standard deviations more random ``token`` is than ordinary text of its length.

    Null for plain numbers, which are identifiers or amounts rather than keys.
    """
    body = _body(token)
    lower = F.lower(body)
    tests = {"hex": (lower, lower.rlike("^[0-9a-f]+$")), "base32": (body, body.rlike("^[A-Z2-7]+$"))}
    out = _battery(body, "base64")
    for name in ("base32", "hex"):
        value, fits = tests[name]
        out = F.when(fits, _battery(value, name)).otherwise(out)
    return F.when(~body.rlike("^[0-9]*$"), out)


def _battery(token: Column, encoding: str) -> Column:
    alphabet, half = "".join(ALPHABETS[encoding]), len(ALPHABETS[encoding][0])
    k = len(alphabet)
    per_symbol = (k * COINCIDENCE[encoding] - 1) / math.sqrt(2 * (k - 1))

    square = lambda x: F.pow(x, F.lit(2.0))

    def measured(v: Column) -> Column:
        """Counts and sums over ``v``, the token's symbols as numbers from 0 to k - 1."""
        zero = F.struct(*[F.lit(0.0).alias(c) for c in ("n", "high", "sum", "squares", "products", "changes")],
                        F.lit(None).cast("double").alias("last"))
        sums = F.aggregate(v, zero, lambda a, x: F.struct(
            (a["n"] + 1).alias("n"), (a["high"] + (x >= half).cast("double")).alias("high"),
            (a["sum"] + x).alias("sum"), (a["squares"] + x * x).alias("squares"),
            (a["products"] + F.coalesce(x * a["last"], F.lit(0.0))).alias("products"),
            (a["changes"] + F.coalesce(((x >= half) != (a["last"] >= half)).cast("double"), F.lit(0.0))).alias("changes"),
            x.alias("last")))
        symbols = F.array(*[F.lit(float(i)) for i in range(k)])
        same = F.aggregate(symbols, F.lit(0.0), lambda a, s: a + square(F.size(F.filter(v, lambda x: x == s))))
        return F.struct(sums.alias("s"), same.alias("same"), F.get(v, F.lit(0)).alias("first"))

    def scores(m: Column) -> Column:
        s = m["s"]
        n, mean = s["n"], s["sum"] / s["n"]
        chi = (m["same"] * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        # Changes between the parts, against their mean and variance for a random order.
        both = 2 * s["high"] * (n - s["high"])
        runs = F.when(both > n, (s["changes"] - both / n) / F.sqrt(
            both * (both - n) / (n * n * (n - 1)))).otherwise(F.sqrt(n))
        pairs = s["products"] - mean * (2 * s["sum"] - m["first"] - s["last"]) + (n - 1) * mean * mean
        serial = F.coalesce(F.try_divide(pairs, s["squares"] - n * mean * mean), F.lit(1.0)) * F.sqrt(n)
        ordinary = F.sqrt(square(per_symbol * n) + n)
        return (ordinary - F.sqrt(square(chi) + square(runs) + square(serial))) / F.sqrt(1 + ordinary)

    numbers = F.transform(F.array_remove(F.split(token, ""), ""),
                          lambda c: (F.instr(F.lit(alphabet), c) - 1).cast("double"))
    return let(let(numbers, measured), scores)


def evidence_cutoff(texts: DataFrame, text_col: str = "text", false_discovery: float = 0.05,
                  min_token: int = MIN_TOKEN) -> float:
    """The least evidence reported so that at most ``false_discovery`` of the reports are ordinary text.

    All tested tokens of all texts are counted by their evidence; only these
    counts (400 at most) reach the driver.
    """
    tokens = texts.select(F.explode(token_spans(F.col(text_col), min_token)).alias("t"))
    step = F.floor(F.least(F.greatest(F.col("t.evidence"), F.lit(0.0)), F.lit(float(TOP_BITS))))
    counts = dict(tokens.groupBy(step.alias("step")).count().collect())
    tested, reported, cutoff = sum(counts.values()), 0, math.inf
    for at in sorted(counts, reverse=True):
        reported += counts[at]
        if tested * 2.0 ** -at <= false_discovery * reported:
            cutoff = at
    return cutoff


def secret_spans(text: Column, cutoff: float, min_token: int = MIN_TOKEN) -> Column:
    """All spans as an array of (start, kind, end), by start and then kind.

    Positions are code points, ends exclusive. A random token that overlaps a
    span of a fixed form is not listed again.
    """
    plain = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))

    def merged(known: Column) -> Column:
        if math.isinf(cutoff):
            return F.sort_array(known)
        extra = F.filter(token_spans(text, min_token), lambda t: (t["evidence"] >= cutoff) & ~F.exists(
            known, lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
        return F.sort_array(F.concat(known, F.transform(extra, plain)))

    return let(F.transform(known_spans(text), plain), merged)


def find_secrets(docs: DataFrame, text_col: str = "text", false_discovery: float = 0.05,
                 min_token: int = MIN_TOKEN) -> DataFrame:
    """``docs`` with a column ``secrets``: the spans found in each text.

    Null and empty texts have no spans. Repeated rows get equal spans. A column
    of ``docs`` named ``secrets`` is replaced.
    """
    cutoff = evidence_cutoff(docs, text_col, false_discovery, min_token)
    text = F.coalesce(F.col(text_col), F.lit(""))
    return with_columns(docs, {"secrets": secret_spans(text, cutoff, min_token)})


def redacted(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(
            s["start"] >= acc["at"], F.concat(acc["out"], gap, F.lit(mask))).otherwise(acc["out"]).alias("out"))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, lambda acc: F.concat(
        acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))).otherwise(text)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and list the secrets of every document."""
    docs = find_secrets(read(spark, tables_dir, "documents").select("doc_id", "text"))
    found = docs.select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"), count(3).alias("n_random"))
