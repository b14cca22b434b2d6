"""Main text of pages made up for the test, in semantic markup and in class names."""

import itertools
import random
import time

import numpy as np
import pytest

from contextcast.llm.dom import Page, joined
from contextcast.llm.main_text import HIDDEN, decode, example_page, extract_main_text, main_texts, train

from .conftest import prose


@pytest.fixture(scope="module")
def model():
    return train()


def test_article_without_its_surroundings(spark):
    story = [prose(1, 40), "Short.", prose(2, 60)]
    body = "".join(f"<p>{p}</p>" for p in story)
    around = ('<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>', "<footer>&copy; Example</footer>")
    pages = [
        (1, f'<html><head><title>T</title><script>var a="</p>";</script></head><body>{around[0]}<div class="ad">Buy now</div>'
            f"<article><h1>A &amp; B</h1>{body}</article>{around[1]}"),
        (2, f'<body><div class="navbar"><a href="/">Home</a></div><div class="post-content"><h1>A &amp;\n B</h1>{body}</div>'
            f'<div class="comments"><p>{prose(3, 20)}</p></div><form><label>Name</label><input></form></body>'),
        (3, None), (4, ""), (5, "<p"),
    ]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(pages, "page_id long, html string")).collect()}
    assert got[1] == got[2] == " ".join(["A & B", *story])
    assert got[3] == got[4] == ""


def test_blocks_and_inline_elements():
    page = Page("<p>a<b>b</b>c\n d<br>e<p>f<ul><li>g<li>h</ul><!-- x --><script>i</script>j")
    assert joined([(b, t) for n, b, t in page.texts if n.tag != "script"]) == "abc d e f g h j"


def test_unseen_layouts(model):
    def in_story(node):
        return node is not None and ("truth" in node.tokens or in_story(node.parent))

    draw, good = random.Random(77), 0
    for _ in range(100):
        source = example_page(draw)
        story = {w for n, _, t in Page(source).texts if in_story(n) for w in t.split()}
        kept = set(main_texts([source], model)[0].split())
        good += len(story & kept) >= 0.95 * max(len(story), len(kept))
    assert good >= 90


LINKS = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li></ul>'


@pytest.mark.parametrize("page", [
    f'<nav>{LINKS}</nav><div id="c1">STORY</div><footer>&copy; Example</footer>',
    f'<div id="mw-head">{LINKS}</div><div class="mw-body"><div class="mw-parser-output">STORY</div></div><footer>&copy; Example</footer>',
    "STORY", f"<nav>{LINKS}</nav>STORY<footer>&copy; Example</footer>",
    f"<table><tr><td>{LINKS}</td><td>STORY</td></tr></table>",
    f'<div class="container"><div class="row"><div class="col-8">STORY</div><div class="col-4">{LINKS}</div></div></div>',
])
def test_articles_that_nothing_names(model, page):
    for seed in range(10):
        story = [prose(100 * seed + i, random.Random(seed + i).choice([4, 12, 50])) for i in range(8)]
        source = f"<html><body>{page}</body></html>".replace("STORY", "".join(f"<p>{p}</p>" for p in story))
        assert main_texts([source], model) == [" ".join(story)]


def test_stray_quotes_in_tags():
    texts = lambda source: [t for _, _, t in Page(source).texts]
    assert texts("""<p title="5" tall">a</p><p data-x=it's>b</p><p title='>'>c</p><p a="b""") == ["a", "b", "c"]
    assert texts("a<!-->b--><!x>c<!-- > -->d< e <a <b>f") == ["a", "b-->", "c", "d< e ", "f"]


@pytest.mark.parametrize("piece", ["<a ", '<a b="', "<a>", "<div>", "<b><p>", "</b>", "<!--", "<a><br>"])
def test_unclosed_tags_take_linear_time(piece):
    start = time.process_time()
    Page(piece * (100_000 // len(piece)))
    assert time.process_time() - start < 1


def test_decoding_finds_the_likeliest_choice():
    draw = random.Random(8)
    for _ in range(60):
        page = Page("".join(draw.choices(["<div>", "<p>", "</div>", "<button>", "</button>", "x"], k=12)))
        for i, node in enumerate(page.nodes):
            node.order = i
        odds = np.array([draw.gauss(0, 2) for _ in page.nodes])
        allowed = [k for k in itertools.product([True, False], repeat=len(odds)) if k[0] and all(
            not k[n.order] or k[n.parent.order] and n.tag not in HIDDEN for n in page.nodes[1:])]
        cost = lambda keep: sum(np.logaddexp(0, -o if k else o) for k, o in zip(keep[1:], odds[1:]))
        assert cost(decode(page, odds)) == pytest.approx(min(map(cost, allowed)))


def test_odd_pages(spark):
    long = "<article>" + f"<p>{prose(1, 50)}</p>" * 3000 + "</article>"
    rows = [(1, long, 5), (1, long, 5), (2, None, 6), (3, "<p>\x00</p>", 7)]
    frame = spark.createDataFrame(rows, "page_id long, html string, text int")
    got = extract_main_text(frame)
    assert got.columns == ["page_id", "html", "text"]
    texts = sorted((r["page_id"], r["text"]) for r in got.collect())
    assert texts[:2] == [(1, " ".join([prose(1, 50)] * 3000))] * 2 and texts[2] == (2, "")
    assert extract_main_text(frame.limit(0)).count() == 0
