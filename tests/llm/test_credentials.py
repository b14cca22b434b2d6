"""Secret spans against Python's regular expressions, and the randomness margin. All credentials are made up."""

import base64
import random
import re
import string

from pyspark.sql import functions as F

from contextcast.llm.credentials import KINDS, find_secrets, margin, redacted

NAMES = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)


def expected(text):
    spans = [(m.start(), 0, m.end()) for m in NAMES.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def test_known_forms_match_a_plain_search(spark):
    texts = ["", None, 'password = "hunter22" and Secret:abc', "token: token: abcdefgh", "API_KEY=abcdef password='123456'",
             "😀é AKIA" + "Q" * 16 + " x", "AKIA" + "Q" * 15, "f" * 23 + " " + "0a" * 12 + "g" + "b" * 30,
             "passwd" + " " * 30 + "= zzzzzzz", "secret=" + "ab" * 20, "token=abcdef " * 300]
    rows = find_secrets(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")).collect()
    for row in rows:
        found = [tuple(s) for s in row["secrets"] if KINDS[s["kind"]] != "random"]
        assert found == expected(texts[row["i"]] or ""), texts[row["i"]]


def test_random_keys_stand_out_from_words(spark):
    draw = random.Random(4)
    keys = [base64.b64encode(draw.randbytes(36)).decode() for _ in range(20)]
    words = ["averylongcompoundwordwithoutanykey", "src/main/java/example/ApplicationServer", "CamelCaseNamesCanGetQuiteLong12"]
    text = [" ".join(words)] * 30 + [f"see {k} here" for k in keys]
    rows = find_secrets(spark.createDataFrame([(t,) for t in text], "text string")).collect()
    hit = [bool(r["secrets"]) for r in rows]
    assert not any(hit[:30]) and sum(hit[30:]) >= 18
    numbers = spark.createDataFrame([("1234567890" * 3,)], "t string").select(margin(F.col("t"))).first()[0]
    assert numbers is None


def test_few_keys_stand_out_from_very_many_paths(spark):
    # Made-up keys and paths.
    draw = random.Random(6)
    symbols = string.ascii_letters + string.digits + "+/"
    keys = ["".join(draw.choices(symbols, k=n)) for n in (32, 40) for _ in range(10)]
    words = "news archive Products images summer travel city Guide review index market story".split()
    paths = ["/".join([*draw.choices(words, k=4), str(draw.randint(2000, 2030)), draw.choice(words)]) for _ in range(40_000)]
    text = [" ".join(paths[i::400]) for i in range(400)] + [f"see {k} here" for k in keys]
    hit = [len(r["secrets"]) for r in find_secrets(spark.createDataFrame([(t,) for t in text], "text string").repartition(4, "text")
                                                   ).orderBy(F.col("text").startswith("see ")).collect()]
    assert sum(hit[:400]) == 0 and sum(hit[400:]) >= 18


def test_redaction_and_odd_rows(spark, documents, no_documents):
    one = find_secrets(spark.createDataFrame([("é password=hunter22 and token=abcdef1.",)], "text string"))
    assert one.select(redacted(F.col("text"), F.col("secrets"))).first()[0] == "é [SECRET] and [SECRET]"
    found = find_secrets(documents)
    assert found.count() == documents.count() and set(found.columns) == {*documents.columns, "secrets"}
    assert find_secrets(no_documents).count() == 0
