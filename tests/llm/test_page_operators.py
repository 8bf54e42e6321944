"""Web archives, main texts and vector search on small invented tables."""

import gzip
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import main_text, vector_search, warc


def test_archives_round_trip_and_salvage(spark, scratch_dir):
    path = f"{scratch_dir}/archives"
    pages = spark.createDataFrame([(i, f"http://x/{i}", h) for i, h in enumerate(["a" * 200, None, "short", "a" * 200, "short", "é" * 90])], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), path)
    rows = {r["page_id"]: r for r in warc.page_records(warc.read_archives(spark, path)).collect()}
    assert {i: (r["payload_bytes"], r["record_type"], r["refers_to"]) for i, r in rows.items()} == {
        0: (200, "response", None), 1: (0, "response", None), 2: (5, "response", None), 3: (200, "revisit", 0), 4: (5, "response", None), 5: (180, "response", None)
    }
    data = b"".join(r["content"] for r in spark.read.format("binaryFile").load(path).collect())
    whole = [r for r in warc.salvage(memoryview(data)) if "headers" in r]
    # Bytes overwritten for the test: the second record is lost and reported, the others are found again.
    at = whole[1]["offset"]
    damaged = data[: at + 12] + b"\0" * 20 + data[at + 32 :]
    found = list(warc.salvage(memoryview(damaged)))
    assert [r["headers"]["warc-record-id"] for r in found if "headers" in r] == [r["headers"]["warc-record-id"] for i, r in enumerate(whole) if i != 1]
    assert any("headers" not in r and r["offset"] == at for r in found)


def one_member(count):
    """A made-up archive whose records share one gzip member, as plain gzip of a file gives."""
    draw = random.Random(1)
    bodies = ["".join(draw.choices("abcdefgh ", k=3000)) for _ in range(count)]
    records = "".join(f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: {i}\r\nContent-Length: {len(b)}\r\n\r\n{b}\r\n\r\n" for i, b in enumerate(bodies))
    return gzip.compress(records.encode())


def test_salvage_reads_a_cut_off_or_damaged_member_up_to_its_damage():
    data = one_member(20)
    assert len(list(warc.salvage(memoryview(data)))) == 20
    cut = list(warc.salvage(memoryview(data[: len(data) * 3 // 4])))
    ids = [int(r["headers"]["warc-record-id"]) for r in cut[:-1]]
    assert ids == list(range(len(ids))) and len(ids) >= 14
    assert "headers" not in cut[-1] and cut[-1]["length"] == len(data) * 3 // 4
    half = len(data) // 2
    damaged = list(warc.salvage(memoryview(data[:half] + b"\xff" * 300 + data[half + 300 :])))
    assert sum("headers" in r for r in damaged) >= 9 and "headers" not in damaged[-1]


def test_gaps_are_stored_and_logged(spark, scratch_dir, caplog):
    folder = f"{scratch_dir}/damaged"
    os.makedirs(folder)
    with open(f"{folder}/one.warc.gz", "wb") as file:
        file.write(one_member(3) + b"no archive" + one_member(2))
    stock = warc.take_stock(warc.read_archives(spark, folder), f"{scratch_dir}/stock")
    assert stock.where("headers IS NOT NULL").count() == 5
    assert [r["length"] for r in stock.where("headers IS NULL").collect()] == [10]
    assert "1 gaps with 10 bytes" in caplog.text


def test_main_text_leaves_out_furniture():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=x>Menu</a></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>Title &amp; more</h1><p>First <b>bold</b>
    text that is long enough to count as an article.<br>Next line.<p>Second paragraph, also with a few words.</article>
    <section id="comments"><p>A reader says something long about this article here.</p></section><footer>&copy; x</footer></body></html>"""
    assert main_text.extract(page) == "Title & more First bold text that is long enough to count as an article. Next line. Second paragraph, also with a few words."
    assert main_text.extract("") == main_text.extract("<nav>Menu</nav>") == ""


def test_main_text_keeps_all_articles_and_sections():
    first, second, third = ("A long sentence about rivers. " * n for n in (30, 20, 3))
    two = f"<body><div><article><p>{first}</p></article><article><p>{second}</p></article></div></body>"
    assert main_text.extract(two) == f"{first}{second}".strip()
    lead = f"<body><nav>Home</nav><div><div><p>{third}</p></div><div><p>{first}</p><p>{second}</p></div></div></body>"
    assert main_text.extract(lead) == f"{third}{first}{second}".strip()


PROSE = "The river rises in the hills and reaches the sea after a long way through the plain. "


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content-sidebar-wrap'>{}<div class='sidebar'>Latest posts</div></div>",
        "<div class='site-footer-sidebar'><nav>Home</nav>{}</div>",
        "<form id='page' action='/'><input name=state>{}<div class=footer>Imprint</div></form>",
        "<p class='notice'>We use cookies.{}",
        "<div class='comments-open'>{}</div>",
        "{}<div id='comments'><article class='comment-body'><p>" + PROSE * 40 + "</p></article></div>",
        "{}<div class='related'><article><p>" + PROSE * 2 + "</p></article></div>",
        "<ul class=menu><li>Home<li>News</ul>{}",
    ],
)
@pytest.mark.parametrize("article", ["<article>{}</article>", "<main><div class='article-header'>{}</div></main>", "<div class='story'>{}</div>"])
def test_main_text_survives_its_wrappers(page, article):
    body = f"<h1>On rivers</h1><p>{PROSE * 3}</p><p>{PROSE * 2}</p>"
    html = "<html><body>" + page.replace("{}", article.replace("{}", body)) + "</body></html>"
    assert main_text.extract(html) == f"On rivers {PROSE * 5}".strip()


def test_main_text_of_random_nested_pages():
    """Articles in random wrappers, with furniture beside every level, come back whole and alone."""
    draw = random.Random(5)
    wrappers = ["<div class='layout'>{}</div>", "<div class='has-sidebar'>{}</div>", "<section>{}</section>", "<form>{}</form>", "<table><tr><td>{}</table>", "<div id='main-sidebar-wrap'>{}</div>"]
    beside = ["<nav><a href=/>Home</a><a href=/n>News</a></nav>", "<div class='ad'>Buy two lamps now.</div>", "<aside><p>Most read this week</p></aside>", "<p class='notice'>We use cookies.", "<script>if (a < b) { '<article>' }</script>", "<footer>&copy; Someone</footer>"]
    for _ in range(200):
        blocks = [PROSE * draw.randint(1, 4) for _ in range(draw.randint(1, 6))]
        html = "<article>" + "".join(f"<p>{b}" + draw.choice(["</p>", ""]) for b in blocks) + "</article>"
        for _ in range(draw.randint(0, 5)):
            html = draw.choice(wrappers).replace("{}", draw.choice(["", *beside]) + html + draw.choice(["", *beside]))
        assert main_text.extract(f"<body>{html}</body>") == "".join(blocks).strip(), html


def test_search_equals_all_scores(spark):
    x = np.random.default_rng(2).normal(size=(300, 20)).astype(np.float32)
    x[7] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [None] * 20), (302, [float("nan")] * 20)]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=5).collect()
    v = np.floor(64 * x.astype(float))
    expected = set()
    for q in range(0, 300, 20):
        order = [i for i in np.lexsort((np.arange(300), -(v @ v[q]))) if i != q][:5]
        expected |= {(q, rank + 1, int(i), int(v[i] @ v[q])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in found} == expected
