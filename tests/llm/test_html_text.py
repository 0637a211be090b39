"""Main text of web pages. The pages are made up for these tests."""

from jobmart.llm.html_text import Page, extract_text


def test_article_only():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script><body class="search">
    <header><h1>Site</h1></header><nav><ul><li><a href="/">Menu</a></ul></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>A &amp; B</h1><p>One <b>bold</b>ly<br>two&nbsp; three<p>Next <!-- <p>not this --> one &lt;tag&gt; 1 < 2
    <aside>Beside</aside><div class="ad-box">Buy</div><ul><li>x<li>y</ul><form><p>Mail?</form><section id="comments"><article>Nice!</article></section></article>
    <article><h2>Other</h2></article><footer>&copy; us</footer></body></html>"""
    assert Page(page).text() == "A & B\n\nOne boldly two three\n\nNext one <tag> 1 < 2\n\nx\n\ny"


def test_odd_pages():
    assert Page("").text() == Page("<p").text() == Page("<nav>menu</nav>").text() == ""
    assert Page("plain text").text() == "plain text"
    assert Page("<article><p>cut &am").text() == "cut &am"
    assert Page("<article><p>cut <a href='x").text() == "cut"
    assert Page("</p></div><p>stray</p>").text() == "stray"
    assert Page("<form id=login><main><h1>Whole page in a form</h1></main></form>").text() == "Whole page in a form"
    assert Page("<div>" * 5000 + "deep").text() == "deep"
    assert len(Page("<article>" + "<p>word</p>" * 50_000).text()) == 50_000 * 6 - 2


def test_ids_that_repeat_a_heading():
    page = """<article><h1>Paper</h1><section id="related-work"><h2>Related <i>work</i></h2><p>Others</p></section><h2 id='login'>Login</h2><p>How</p>
    <section id="search"><h3>Search</h3>Trees</section><div id="related"><h3>More to read</h3>Gone</div><div id="share" class="share"><h3>Share</h3></div></article>"""
    assert Page(page).text() == "Paper\n\nRelated work\n\nOthers\n\nLogin\n\nHow\n\nSearch\n\nTrees"


def test_classes_that_tell_about_the_page():
    for name in ("post has-sidebar", "no-sidebar", "post comments-open", "category-social", "tag-search", "entry-content no-sidebar"):
        assert Page(f'<article class="{name}"><h1>Title</h1><p>Text</p></article>').text() == "Title\n\nText", name
    page = '<article><h1>Title</h1><section class="ad-hoc-analysis"><p>Text</p></section><div class="ad-box">Buy</div><div class="post-comments">Nice</div></article>'
    assert Page(page).text() == "Title\n\nText"


def test_headers_of_the_site_go():
    assert Page("<header><div>Site name</div><p>Tagline</p></header><div><p>Text</p></div>").text() == "Text"
    assert Page("<header><h1>Title</h1></header><p>Text</p>").text() == "Title\n\nText"
    assert Page("<article><header><h2>Title</h2></header><p>Text</p></article>").text() == "Title\n\nText"


def test_copies_of_a_page_keep_their_text(spark):
    page = "<body><h1>Title</h1><div><p>The same text on every copy</p></div>"
    rows = [(i, f"https://copies.example/{i}", page, "given") for i in range(12)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, _host string"))
    assert found.columns == ["page_id", "url", "html", "_host", "text"]
    assert {r.text for r in found.collect()} == {"Title\n\nThe same text on every copy"}


def test_title_outside_of_articles():
    cards = "".join(f"<article><h2>Card {i}</h2>Read on</article>" for i in range(9))
    assert Page(f"<div><h1>Title</h1><div>The main text of this page</div></div><div>{cards}</div>").text() == "Title\n\nThe main text of this page"
    assert Page("<header><h1>Site</h1></header><article><h2>Post</h2><p>Its text</article>").text() == "Post\n\nIts text"


def test_templates_of_a_host_go(spark):
    shared = "<div><p>The site's own box</p></div>"
    rows = [(i, f"https://Site.example/{i}", f"<body>{shared}<div><p>Text {i}</p><p>Quoted everywhere</p></div>", "old") for i in range(40)]
    rows += [(100, "https://other.example/", f"<body>{shared}<div>Own</div>", "old"), (101, None, f"{shared}", None), (102, "not a url", None, None)]
    rows += [(200 + i, "https://site.example/x", f"<article><h1>Copy</h1>{shared}</article><p>{i}</p>", None) for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert len(found) == len(rows)
    assert all(found[i].startswith(f"Text {i}") and "own box" not in found[i] for i in range(40))
    assert found[100] == "The site's own box\n\nOwn" and found[101] == "The site's own box" and found[102] == ""
    assert all(found[200 + i] == "Copy\n\nThe site's own box" for i in range(20))  # an article's own text stays
    assert extract_text(pages.limit(0)).count() == 0


def test_recurring_boxes_in_articles_go(spark):
    box = "<div><a href='/x'>Send to a friend</a></div>"
    rows = [(i, f"https://site.example/{i}", f"<article><h1>Post {i}</h1>{box}<p>Text {i}</p><div><p>Repeated passage</p></div></article>") for i in range(30)]
    rows += [(100 + i, f"https://site.example/c{i}", "<article><h1>Copy</h1><ul><li>Own list</ul></article>") for i in range(30)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Post {i}\n\nText {i}\n\nRepeated passage" and found[100 + i] == "Copy\n\nOwn list" for i in range(30))


def test_template_of_a_few_pages_of_a_large_host(spark):
    side = "<div><p>Sidebar of one section</p></div>"
    rows = [(i, f"https://big.example/{i}", f"<body>{side if i < 12 else ''}<div>Text {i}</div>") for i in range(600)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Text {i}" for i in range(600)}
