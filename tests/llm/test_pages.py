import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from caudal.llm.html_text import _content_side, extract_main_text, main_text
from caudal.llm.url_filter import filter_urls, possible_entries, url_host

PARAGRAPH = "A long paragraph of plain prose that says something about the matter at hand, and goes on for a while. " * 3


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("plain &amp; simple " * 20, " ".join(["plain & simple"] * 20)),
        ("<article><h1>T</h1><p><b>One<br>\n two<p>Three&nbsp;<i>f</i>our</article><footer>F</footer>", "T\nOne two\nThree four"),
        ("<nav><ul><li><a href='/'>Home</a></ul></nav><main><header><h1>T</h1></header><p>x<aside>no</aside><div class='comments'><p>me too</div></main>", "T\nx"),
        (f"<body><div id=menu>Home</div><div><p>{PARAGRAPH}</p><p>Short.</p><p>{PARAGRAPH}</p></div><div class='cookie-notice'>We use cookies</div>", f"{PARAGRAPH.strip()}\nShort.\n{PARAGRAPH.strip()}"),
        ("<head><title>no</title><style>p{}</style></head><script>var t='</p>';</script><article>yes<!-- <p>no --><form>no<input></form></article>", "yes"),
        ("<article>a < b <p title='x>y'>c</article", "a < b\nc</article"),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<article class='post tag-politics'><header class='entry-header'><h1>T</h1></header><p>x</article>", "T\nx"),
        ("<body class='has-sidebar menu'><main class='search'><p>x</main><div class='sidebar'>no</div>", "x"),
        ("<div class='sidebar'><p>no</p><article>x</article></div>", "x"),
        (f"<div class='widget'><p>{PARAGRAPH * 2}</p><p>{PARAGRAPH * 2}</p></div>", f"{(PARAGRAPH * 2).strip()}\n{(PARAGRAPH * 2).strip()}"),
        ("<article>x</article><div id='comments'><article class='comment-body'>me too</article></div>", "x"),
    ],
)
def test_class_words_do_not_hide_articles(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("lines", [["Who is there?", "It is me.", "Come in."] * 5, ["两个鸡蛋", "把面粉和水放在碗里", "煮十分钟"]])
def test_pages_of_short_lines_keep_their_text(lines):
    # The dialogue and the recipe are made up for this test.
    page = "<nav><a href='/'>Home</a></nav><div>" + "".join(f"<p>{x}</p>" for x in lines) + "</div><footer>F</footer>"
    assert main_text(page) == "\n".join(lines)


@pytest.mark.parametrize("size", [50, 552, 5_000])
@pytest.mark.parametrize("opening", ["<div class='comments'>", "<section id=comment-list class=comment>", "<div class='ad'>", "<div class=cookie-notice>", "<div class='newsletter box'>", "<form>", "<div class='ad'><div class='content'>"])
def test_comments_adverts_notices_and_forms_of_any_length_go(opening, size):
    # The block's text is made up for this test.
    block = f"{opening}<p>{('some words that nobody came to read ' * 200)[:size]}</p>" + "</div>" * opening.count("<div") + "</section>" * opening.count("<section") + "</form>" * opening.count("<form")
    text = f"{PARAGRAPH.strip()}\nend"
    article = f"<p>{PARAGRAPH}</p>"
    assert main_text(f"<article>{article}{block}<p>end</p></article>") == text
    assert main_text(f"<article>{article}<p>end</p></article>{block}") == text
    assert main_text(f"<div>{block}{article * 20}</div>").count("A long paragraph") == 60


def test_a_form_around_the_whole_page_keeps_its_text():
    assert main_text(f"<form><div><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div></form>") == "\n".join([PARAGRAPH.strip()] * 2)
    assert main_text(f"<form><nav>no</nav><main><p>{PARAGRAPH}</p></main></form>") == PARAGRAPH.strip()


def test_the_cut_is_the_cheapest_labelling():
    dice = random.Random(3)
    for _ in range(200):
        nodes = [(dice.randrange(3), dice.choice([0, 0.5, 1, 3, 8]), dice.choice([0, 0.7, 1, 4])) for _ in range(dice.randint(1, 8))]
        edges, last = [], {}
        for i, (container, _, _) in enumerate(nodes):
            edges += [(i - 1, i, 0.5)] * (i > 0) + [(last.get(container), i, 1.0)] * (container in last)
            last[container] = i

        def cost(keep, nodes=nodes, edges=edges):
            return sum(other if k else content for k, (_, content, other) in zip(keep, nodes, strict=True)) + sum(w for a, b, w in edges if keep[a] != keep[b])

        assert cost(_content_side(nodes)) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=len(nodes)))))


def test_links_between_long_paragraphs_go():
    page = f"<div><p>{PARAGRAPH}</p><p><a href='/'>Read this too</a></p><p>Short.</p><p>{PARAGRAPH}</p></div>"
    assert main_text(page) == f"{PARAGRAPH.strip()}\nShort.\n{PARAGRAPH.strip()}"


@pytest.mark.parametrize("empty", ["<svg class='icon'/>", "<object data='x' />", "<svg>", "<select>", "<svg><path d=''/></svg>", "<svg-icon></svg-icon>"])
def test_text_after_empty_and_unclosed_elements_stays(empty):
    assert main_text(f"<article><p>one {empty} two</p><p>three</p></article>") == "one two\nthree"


def test_long_and_odd_pages(spark):
    rows = [(1, None), (1, "<article>a</article>"), (None, "<div>" * 3_000 + "<li>x" * 3_000), (3, "<" * 5_000 + '<p class="' * 2_000)]
    pages = spark.createDataFrame([(i, h, "old") for i, h in rows], "page_id long, html string, text string")
    assert [r.text for r in extract_main_text(pages).where("page_id = 1").orderBy("html").collect()] == ["", "a"]
    assert extract_main_text(pages).count() == 4 and extract_main_text(pages.limit(0)).collect() == []


def test_lists_count_as_they_stood_at_fetch_time(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    history = [
        ("Example.com", "block", "add", day(5)), ("example.com", "block", "add", day(5)), ("example.com", "block", "remove", day(10)),
        ("example.com", "block", "add", day(20)), ("www.example.com/good/", "allow", "add", day(1)), ("other.org", "block", "add", None), (None, "block", "add", day(1)),
        ("deep.net/a/b/c/d", "block", "add", day(1)),
    ]
    captures = [
        (1, "http://a.example.com/x", day(4), None), (2, "http://a.example.com/x", day(5), "block"), (3, "https://u@EXAMPLE.com:80", day(9), "block"),
        (4, "http://example.com/", day(10), None), (5, "http://example.com/good/page?q", day(21), "allow"), (6, "http://example.com/goods", day(21), "block"),
        (7, "http://notexample.com/", day(21), None), (8, None, day(21), None), (9, "http://example.com", None, None), (10, "", day(21), None), (None, "example.com", day(21), "block"),
        (11, "http://deep.net/a/b/c/d/e.html", day(2), "block"), (12, "http://deep.net/a/b/c", day(2), None),
    ]
    lists = spark.createDataFrame(history, "entry string, verdict string, action string, at timestamp")
    table = spark.createDataFrame([(i, u, t, "x") for i, u, t, _ in captures], "page_id long, url string, fetched_at timestamp, entry string")
    found = {r.page_id: (r.verdict, r.allowed) for r in filter_urls(table, lists).collect()}
    assert found == {i: (v, v != "block") for i, _, _, v in captures}
    assert filter_urls(table.limit(0), lists).collect() == []
    assert all(r.allowed for r in filter_urls(table, lists.limit(0)).collect())


def test_a_port_is_no_host(spark):
    urls = ["example.com:80/a", "http://example.com:80/a", "example.com/a", "HTTPS://user:1@www.Example.com:8443?x", "//example.com"]
    rows = spark.createDataFrame([(x,) for x in urls], "url string").select(url_host(F.col("url")), F.element_at(possible_entries(F.col("url")), -1)).collect()
    assert [r[0] for r in rows] == ["example.com"] * 5
    assert [r[1] for r in rows][:3] == ["example.com/a"] * 3
