"""Main text of pages that the tests write out, against the text they hold."""

import pytest

from cadence.llm.html_text import extract_text, main_text

LONG = "Some words that fill a paragraph of the article well enough to count. " * 2

CASES = {
    "article": ("<html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body><nav><ul><li><a href=/>Home</a>"
                "</ul></nav><div class=\"ad\">Buy</div><article><h1>A &amp; B</h1><p><b>One<br>two.<br><p>Three &lt;3&nbsp; four.</p>"
                "<div class='box advert'>Buy</div><p>Five</p></article><footer>&copy; us</footer>", "A & B\nOne two.\nThree <3 four.\nFive"),
    "no article": (f"<body><div id=menu><a>x</a></div><h1>Title</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p><div class=comments><p>{LONG * 9}"
                   f"</p></div><p>Terms</p>", f"Title\n{LONG.strip()}\nShort.\n{LONG.strip()}"),
    "several articles": (f"<article><p>Teaser</p></article><article><p>{LONG}</p><section id='comments'><article>{LONG * 5}</article></section>"
                         "<p>End</p></article>", f"Teaser\n{LONG.strip()}\nEnd"),
    "nested side element": ("<main><aside><div>a<aside>b</aside>c</div></aside><p>d</p><form><p>e</form></main>", "d"),
    "comment and quotes": ("<article><!-- <p>no</p> --><p title='a>b'>yes 1 < 2</p></article>", "yes 1 < 2"),
    "cut off": ("<article><p>kept text <a href=\"x", "kept text"),
    "empty": ("", ""), "null": (None, ""), "no text": ("<p> </p>", ""), "plain": ("a  b\n c", "a b c"),
    "advert, form and menu amid the text": (
        f"<body><nav>x</nav><p>{LONG}</p><div class=ad>Buy</div><p>Short.</p><form>Name</form><p>{LONG}</p><nav>Parts</nav><p>{LONG}</p>"
        f"<div class=promo>Buy</div><p>The end.</p><footer>us</footer><p>Terms</p>",
        "\n".join([LONG.strip(), "Short.", LONG.strip(), LONG.strip(), "The end."])),
    "short text around an advert": ("<p>One half</p><div class=ad>Buy</div><p>and the other</p>", "One half\nand the other"),
    "left-out paragraph without end tag": ("<article><p>a<p class=notice>Note <b>well</b><p>b<div><p class=ad>Buy</div>c</article>", "a\nb\nc"),
    "left-out items without end tags": (
        "<main><ul><li>a<li class=ad>Buy<ul><li>x<li>y</ul>z<li>b<li class=promo><p>Buy</ul>c<dl><dt class=ad>Buy<dd>d</dl>"
        "<table><tr><td class=ad>Buy<td>e<tr><td>f<td class=ad>Buy</table>g</main>", "a\nb\nc\nd\ne\nf\ng"),
    "head without end tag": ("<html><head><meta charset=utf-8><title>T</title><body><p>text", "text"),
    "left-out element that the article ends": ("<article><p>a</p><div class=ad>Buy</article><article><p>more text</p></article>", "a\nmore text"),
    "links and fragments around text without an article element": (
        f"<div><a href=/>Home</a></div><div><a href=/b>Blog</a> |</div><div><h1>Title</h1><div>{LONG}</div><p>See <a href=/x>this</a>.</p><div>{LONG}"
        f"</div><p>Short end</p></div><div>Copyright 2024 us</div><div><a href=/t>Terms</a></div>",
        "\n".join(["Title", LONG.strip(), "See this.", LONG.strip(), "Short end"])),
    "text on both sides of a list of links": (
        f"<p>{LONG}</p>" + "<div><a href=/>Some other page</a></div>" * 5 + f"<p>{LONG}</p>", f"{LONG.strip()}\n{LONG.strip()}"),
    "long text beside an article element": (
        f"<article><p>a</p></article><div>Follow us.</div><hr><hr><section><p>{LONG}</p><p>{LONG}</p></section>",
        "\n".join(["a", "Follow us.", LONG.strip(), LONG.strip()])),
    "names that only contain a word for side elements": (
        "<article><section id='related-work'><p>a</p></section><p class='search-theory'>b</p><p class='site-footer'>c</p>"
        "<div id=adBox>d</div><p class='intro comment-list'>e</p></article>", "a\nb"),
    "unbalanced quote": ("<article><p class=\"x>text</p><p>more</p></article>", "text\nmore"),
}


@pytest.mark.parametrize("name", CASES)
def test_main_text(name):
    page, want = CASES[name]
    assert main_text(page) == want


def test_long_pages_are_kept_whole():
    assert main_text("<article>" + "<p>a b</p>" * 50_000) == "\n".join(["a b"] * 50_000)
    assert main_text("<p \"" * 20_000 + "x") == ""


def test_every_row_is_kept(spark):
    rows = [(1, "u", CASES["article"][0], "text"), (1, "u", CASES["article"][0], "text"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    want = CASES["article"][1]
    assert sorted(map(tuple, extract_text(pages).collect()), key=str) == sorted(
        [(1, "u", want, len(want))] * 2 + [(None, None, "", 0)], key=str)
    assert extract_text(pages.limit(0)).count() == 0
