"""Main text of web pages. All pages here are made up."""

import pytest

from frostline.llm.main_text import main_text, page_texts, with_main_text

LONG = "This is the story of a ship that was lost at sea and of the people who went to look for it."
MORE = "It was not the first time that they had to leave the harbour in a storm, but it was the last."
NAMES = "Rotterdam Antwerp Hamburg Bremerhaven Valencia Piraeus Algeciras Felixstowe Barcelona Southampton"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("   ", ""), ("<html><body></body></html>", ""),
    # An article keeps its title, short paragraphs and unusual text, and nothing around it.
    (f"<head><title>T</title></head><nav><a href=x>Home</a></nav><div class='top-ad'>{LONG}</div>"
     f"<article><h1>Lost</h1><p>{LONG}<p>So.</p><p>{NAMES}</p></article><footer>&copy; us</footer>",
     f"Lost {LONG} So. {NAMES}"),
    ("<article><p>Hi.</p></article>", "Hi."),
    # Parts set apart inside an article go, the text after them stays, even if they are left open.
    (f"<article><p>{LONG}</p><aside>{MORE}</aside><div class=share><div>Share</div></div><p>End.</p></article>",
     f"{LONG} End."),
    (f"<main><article><p>{LONG}</p><div id=comments><article>{MORE}</article><p>me too</p></div></article></main>", LONG),
    (f"<article>{LONG}<div class=ad>Buy</article><article>{MORE}</article>", f"{LONG} {MORE}"),
    (f"<p class=notice>{MORE}<article><header><h1>Lost</h1></header>{LONG}</article>", f"Lost {LONG}"),
    (f"<div class='has-sidebar'><article>{LONG}</article></div>", LONG),
    (f"<article><p>{LONG}</p><p><a href=1>Read on</a> <a href=2>or here</a></p></article>", LONG),
    # Without an article, headings belong to what follows and lists of names or links are left out.
    (f"<div>Lost</div><div>{LONG}</div><p>So.</p><p>{MORE}</p><div>{NAMES}</div><ul><li><a href=1>One</a></ul>",
     f"Lost {LONG} So. {MORE}"),
    (f"<div><header>Site</header><form>{LONG}</form><p>{MORE}</p><p>Copyright</p><footer>{LONG}</footer></div>", MORE),
    ("<p>Hello <b>wor</b>ld</p>", "Hello world"),
    # Markup, scripts and comments never count as text; references are decoded.
    ("<article><script>var t='</p><p>x';</script><style>p{}</style><!-- no --><p>a&nbsp;&lt;b&gt;\n &#233;<br>c</p>",
     "a <b> é c"),
    ("<article><p>cut off &am", "cut off &am"), ("<article><p>a < b <a href='x", "a < b"),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_long_and_deeply_nested_pages_take_linear_time():
    assert len(main_text("<article>" + f"<p>{LONG}" * 20_000)) == 20_000 * (len(LONG) + 1) - 1
    assert main_text("<div class=ad>" * 50_000 + "x") == ""
    assert main_text("<article>" * 50_000 + "x") == "x"


def test_pages_keep_their_rows(spark, tmp_path):
    rows = [(1, "u", f"<article>{LONG} é</article>"), (1, "u", f"<article>{LONG} é</article>"), (2, None, None),
            (None, "v", "<nav>x</nav>")]
    pages = spark.createDataFrame([(*r, 0, "old") for r in rows],
                                  "page_id long, url string, html string, n_chars int, text string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found = sorted(map(tuple, page_texts(spark, str(tmp_path)).collect()), key=str)
    n = len(LONG) + 2
    assert found == sorted([(1, "u", f"{LONG} é", n), (1, "u", f"{LONG} é", n), (2, None, "", 0), (None, "v", "", 0)],
                           key=str)
    assert with_main_text(pages.limit(0), pages["html"]).isEmpty()
