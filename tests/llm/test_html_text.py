import html
import re

from nestload.llm.html_text import extract_pages, main_text
from tests.conftest import tables_dir


def test_articles_of_the_given_pages_are_whole(spark):
    pages = spark.read.parquet(tables_dir("sf0.01") + "/pages.parquet")
    sources = {r["page_id"]: r["html"] for r in pages.collect()}
    for r in extract_pages(pages).collect():
        article = re.search(r"<article>(.*)</article>", sources[r["page_id"]], re.S).group(1)
        blocks = [re.sub(r"<[^>]+>", " ", b) for b in re.split(r"</?(?:p|h1)\b[^>]*>", article)]
        lines = [" ".join(html.unescape(b).split()) for b in blocks]
        assert r["text"] == "\n".join(x for x in lines if x)


LONG = "A made-up paragraph that is long enough to count as running text of the page. " * 3


def test_pages_without_an_article_element():
    page = (
        "<body><ul><li><a href=/>Home</a></li><li><a href=/x>More</a></li></ul><div id=main><h1>Title</h1>"
        f"<p>{LONG}</p><p>Short.</p><p>{LONG}&amp;&nbsp;more</p></div><div class='comments'><p>{LONG}</p></div>"
        f"<form><p>{LONG}</p></form><ul><li><a href=/>About</a></li></ul></body>"
    )
    assert main_text(page) == f"Title\n{LONG.strip()}\nShort.\n{LONG}& more"


def test_short_lines_at_the_edges_of_the_text_stay():
    long = "".join(f"<p>{LONG}</p>" for _ in range(4))
    menu = "<ul><li><a href=/>Home</a></li><li><a href=/x>More</a></li></ul>"
    start, end = "<p>By <a href=/w>A. Writer</a>, on a made-up day</p>", "<ul><li>First short item.</li><li>Second one.</li><li>Third one.</li></ul>"
    text = "\n".join(["By A. Writer, on a made-up day", *[LONG.strip()] * 4, "First short item.", "Second one.", "Third one."])
    assert main_text(f"<body>{menu}{start}{long}{end}{menu}</body>") == text
    assert main_text(f"<body>{menu}<div>{start}{long}{end}</div><div>Elsewhere</div></body>") == text


def test_a_head_without_an_end_tag_ends_where_the_body_starts():
    head = "<html><head><meta charset=utf-8><title>Name</title><style>p {}</style>"
    for body in [f"<body><p>{LONG}</body>", f"<p>{LONG}", f"<div>{LONG}</div>", LONG]:
        assert main_text(head + body) == LONG.strip()


def test_wrappers_named_after_a_sidebar_are_read():
    side = f"<div class=sidebar><p>{LONG}</p></div>"
    comments = f"<div id=comments><article class=comment><p>{LONG}</p></article></div>"
    for name in ["content-sidebar-wrap", "layout has-sidebar"]:
        for tag in ["article", "main"]:
            page = f"<body><div class='{name}'><{tag}><h1>Title</h1><p>{LONG}</p>{comments}</{tag}>{side}</div>{comments}</body>"
            assert main_text(page) == f"Title\n{LONG.strip()}"
        assert main_text(f"<body><div class='{name}'><p>{LONG}</p></div></body>") == LONG.strip()
        nested = f"<body><h1>Site</h1><main><div class='{name}'><article class='post tag-social'><p>{LONG}</article></div></main></body>"
        assert main_text(nested) == LONG.strip()
    assert main_text(f"<div><p class=notice>Notice<p>{LONG}</div>") == LONG.strip()
    assert main_text(f"<nav><article><p>{LONG}</p></article></nav><div hidden><main>{LONG}</main></div>") == ""


def test_odd_pages(spark):
    assert main_text(None) == main_text("") == main_text("<script>var x = '</p>'</script>") == ""
    assert main_text("plain  text\nonly") == "plain text only"
    assert main_text("<p>a<b>b</b>c<br>d<p>e</i></article>") == "abc d\ne"
    assert main_text("<div>" * 3000 + "deep") == "deep"
    rows = spark.createDataFrame([(None, None, None), (1, "u", "<p>x"), (1, "u", "<p>x")], "page_id long, url string, html string")
    assert sorted(r["text"] for r in extract_pages(rows).collect()) == ["", "x", "x"]
    assert extract_pages(rows.limit(0)).count() == 0


def test_odd_markup_and_named_paragraphs_keep_the_text():
    text = LONG.strip()
    for page in (f"<![foo bar]><p>{LONG}</p>", f"<![><p>{LONG}</p>", f"<p>{LONG}</p></b></div>"):
        assert main_text(page) == text
    assert main_text("<nav><a href='/'>Home</a></nav><article><a href='/x'><p>All of it is linked.</p></a></article>") == "All of it is linked."
    page = f"<article><p>{LONG}</p><p class='search-results'>Found here.</p><p class='widget'>A widget.</p><p class='ad'>Buy.</p></article>"
    assert main_text(page) == f"{text}\nFound here.\nA widget."


def test_deep_nesting_takes_time_in_proportion():
    assert main_text("<div>made up " * 50_000).count("\n") == 49_999
