import pytest

from netreach.llm.main_text import extract, main_text

STORY = "The survey covered every street of the town, and most of its people took part in it, as planned."


def page(body, head="<title>Not part of it</title><style>p{color:red}</style>"):
    return f"<!DOCTYPE html><html><head><meta charset=utf-8>{head}</head><body>{body}</body></html>"


AROUND = """<header class="site"><h1>The Daily Page</h1><a href=/>Home</a></header>
  <nav><ul><li><a href=/a>News</a><li><a href=/b>Sport</a></ul></nav>
  <div class="cookie-notice">We use cookies, as everyone does. <button>Fine</button></div>{}
  <aside><h2>Most read</h2><p>Another story, about something else, that many people read today.</p></aside>
  <form action=/join><p>Join our newsletter, it is free, and it comes every day.</p><input name=mail></form>
  <div id="comments"><h2>Comments</h2><div class=comment><p>I liked this, really, a lot, and so did my whole family.</p></div></div>
  <script>document.write("<p>an advert</p>")</script><footer><p>&copy; 2023 The Daily Page, all rights reserved.</p></footer>"""

ARTICLES = {
    "article": "<article><h1>A title</h1><p>{0}</p><p>Short.</p><div class=ad>Buy this!</div><p>{0}</p></article>",
    "plain boxes": "<div class=post><h1>A title</h1><p>{0}</p><p>Short.</p><p>{0}</p></div>",
    "sections": "<main><section><h1>A title</h1><p>{0}</p></section><section id=a><p>Short.</p></section>"
                "<section id=b><p>{0}</p></section></main>",
    "own header": "<article><header class=entry-header><h1>A title</h1><p>By someone</p></header><p>{0}</p><p>Short."
                  "<p>{0}</article>",
    "title beside the text": "<div><div class=headline><h1>A title</h1></div><div class=text><p>{0}</p><p>Short.</p><p>{0}</p>"
                             "</div></div>",
    "names that only mention others": "<div class='has-sidebar no-comments'><h1 id=related-work>A title</h1><p>{0}</p>"
                                      "<p>Short.</p><p>{0}</p></div>",
    "layout table": "<table><tr><td><h1>A title</h1><p>{0}</p><p>Short.</p><p>{0}</p></td><td><a href=/>Links</a></table>",
    "unclosed markup": "<article><h1>A title</h1><p><b>{0}<br><p>Short.<p>{0}",
}


@pytest.mark.parametrize("kind", ARTICLES)
def test_the_article_is_found_whole_and_alone(kind):
    body = AROUND.format(ARTICLES[kind].format(STORY)) if kind != "unclosed markup" else ARTICLES[kind].format(STORY)
    assert main_text(page(body)) == f"A title\n{STORY}\nShort.\n{STORY}"


def test_links_and_lists_within_an_article_stay():
    body = f"""<div class=content><p>{STORY}</p><ul><li><a href=/1>A source</a></li><li>A remark</li></ul>
      <blockquote>Someone said so.</blockquote><p><a href=/2>See the whole report</a></p><pre>a   b</pre><p>{STORY}</p></div>"""
    assert main_text(page(AROUND.format(body))).split("\n") == [
        STORY, "A source", "A remark", "Someone said so.", "See the whole report", "a b", STORY]


def test_references_and_white_space():
    assert main_text("<p>a &amp;amp; b&nbsp;&#x41;&eacute;\n\t c<b>d</b>e<br>f<!-- x -->g</p><p> </p>") == "a &amp; b Aé cde fg"


def test_pages_without_an_article():
    menu = "<nav><a href=/>Home</a></nav><div class=ad>Buy, buy, buy.</div><footer>(c)</footer>"
    for empty in (None, "", " ", "<p></p>", "<!-- only a comment", "<script>x", page(""), page(menu)):
        assert main_text(empty) == ""
    assert main_text("just 1 < 2 words") == "just 1 < 2 words"


def test_long_and_broken_pages_take_time_in_proportion():
    # Markup of this kind is made up to make a careless parser look at everything again and again.
    for part in ("<", "<a ", "<!--", '<a b="', "<div>", "</p>", "<ul><li>x", "<p>x<div>", "<table><td>"):
        main_text(part * 20_000)
    assert main_text(f"<div>{'<p>word, </p>' * 50_000}</div>").count("word,") == 50_000


def test_column_keeps_rows(spark):
    rows = [(1, f"<p>{STORY}</p>"), (2, None), (2, None), (3, "")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    found = pages.select("page_id", extract(pages.html).alias("text")).collect()
    assert sorted(map(tuple, found)) == [(1, STORY), (2, ""), (2, ""), (3, "")]
    assert pages.limit(0).select(extract(pages.html)).count() == 0
