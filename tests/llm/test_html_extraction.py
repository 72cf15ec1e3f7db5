from homematch.llm import html_extraction
from homematch.llm.html_extraction import main_text

# Invented page around an article.
PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="with-sidebar"><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>old</p> --><div class="top ad">Buy
<div>now</div></div>%s<aside>More</aside><div id="comments"><p>First!</p></div><form><p>Mail</p></form>
<footer>&copy; us</footer></body></html>"""


def test_article_is_kept_whole():
    article = """<article><h1>A &amp; B</h1><p><b>One  two
 &#233;<br>three<p>Of.</p><div class="ad">Ad</div><p>a < b</p><p><a href="x">Only a link</a></p></article>"""
    assert main_text(PAGE % article) == "A & B\nOne two é three\nOf.\na < b\nOnly a link"


def test_heaviest_area_wins_without_an_article():
    links = "<ul>" + "<li><a href='x'>A link in a list</a></li>" * 9 + "</ul>"
    assert main_text(f"{links}<p>The first long line.</p><p>Short</p><p>Another line.</p>{links}") == (
        "The first long line.\nShort\nAnother line.")


def test_removed_elements_do_not_part_an_article():
    gap = "<div class='ad'>Buy</div><aside>More</aside><div class='newsletter'>Mail</div>"
    assert main_text(PAGE % f"<article><p>One.</p>{gap}<p>Two, longer.</p></article>") == "One.\nTwo, longer."
    assert main_text(f"<p>One.</p>{gap}<p>Two, longer.</p>") == "One.\nTwo, longer."
    assert main_text(PAGE % "<main><h1>Title</h1><article><p>Text.</p></article></main>") == "Title\nText."


def test_wrappers_are_kept_whatever_their_names():
    article = "<article class='no-comments'><p>Text.</p></article>"
    for wrapper in ("class='page with-sidebar'", "id='content' class='has-banner'"):
        assert main_text(f"<div {wrapper}>{PAGE % article}</div>") == "Text."
        assert main_text(f"<div {wrapper}><p>Only text.</p></div><div class='ad'>Buy</div>") == "Only text."
    assert main_text("<p>Short.</p><div class='comments'><article><p>A long answer.</p></article></div>") == "Short."


def test_articles_survive_what_surrounds_them():
    article = "<article><h1>Title</h1><p>A long enough text.</p></article>"
    text = "Title\nA long enough text."
    assert main_text(f"<form action='x'>{PAGE % article}</form>") == text
    assert main_text("<form><div><p>A page in one form.</p></div></form><footer>Us</footer>") == "A page in one form."
    assert main_text(PAGE % article.replace("<article", "<article class='post comments-open'")) == text
    assert main_text(f"<div class='comments-open'>{PAGE % article}</div>") == text
    assert main_text(f"<nav><a href='/'>Home</a>{article}<footer>Us</footer>") == text
    assert main_text(f"<nav><a href='/'>Home</a>{article}<nav><a href='/'>Up</a></nav>") == text
    assert main_text(PAGE % (article + "<div>Between</div>" * 4 + "<article><p>Second.</p></article>")) == text + "\nSecond."
    assert main_text("<aside><article>A teaser for another page</article></aside><p>Text.</p>") == "Text."


def test_names_inside_an_article_must_match_whole():
    page = PAGE % ("<article><p>One.</p><div class='related-work'>Two.</div><div class='related-posts'>More</div>"
                   "<div class='ad-slot-3'>Buy</div><section id='comments-area'>First!</section><form>Mail</form></article>")
    assert main_text(page) == "One.\nTwo."
    assert main_text("<article><p>One.</p></article><article class='comment odd'><p>A long answer.</p></article>") == "One."


def test_odd_pages(spark):
    pages = [None, "", "plain", "<p>cut &am", "<nav>open", "<article><p>x<script>y", "<a title='\"", "<<>>",
             "<article>" + "<p>word</p>" * 20_000]
    df = spark.createDataFrame([(i, "u", p, "clash") for i, p in enumerate(pages)],
                               "page_id bigint, url string, html string, text string")
    rows = html_extraction.page_texts(df).orderBy("page_id").collect()
    assert [r.text for r in rows][:7] == ["", "", "plain", "cut &am", "", "x", ""]
    assert rows[8].n_chars == 20_000 * 5 - 1
    assert html_extraction.page_texts(df.limit(0)).count() == 0
