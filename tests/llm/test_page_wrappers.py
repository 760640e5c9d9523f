from shockcast.llm.page_wrappers import align, article_places, expression, extract_articles, infer_wrappers, page_text, structure

# made-up pages
NEWS = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">menu</a></li></ul></nav><!-- <p>no</p> --><div class="ad">buy</div><article><h1>Big &amp; new</h1>
<p>One<b>two</b>  three<br>four<p>five&nbsp;six{extra}</article><footer>&copy; us</footer></body></html>"""
BLOG = '<body><div id="top-banner">hi</div><div class=post><p>A <i>b</i></p><p>c</p></div><div class="comments"><p>first!</p></div>'
SCHEMA = "page_id long, url string, html string, text string, places int"


def test_articles_without_surroundings(spark):
    extra = '<aside>related</aside><div class="cookie notice">accept</div><section class="reader-comments">me too</section>'
    rows = [(1, "http://News.example/1", NEWS.replace("{extra}", "")), (2, "https://news.example:80/2", NEWS.replace("{extra}", extra)),
            (3, "http://blog.example/x", BLOG), (4, None, "<p>lost</p>"), (5, "http://news.example/3", None), (6, "http://news.example/4", ""),
            (7, "bad url", "no tags 1 < 2"), (3, "http://blog.example/x", BLOG), (8, "http://long.example", "<p>word</p>" * 50_000)]
    out = extract_articles(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    texts = {r.page_id: r.text for r in out}
    assert len(out) == len(rows)
    assert texts[1] == texts[2] == "Big & new Onetwo three four five six"
    assert (texts[3], texts[4], texts[5], texts[6], texts[7]) == ("A b c", "lost", "", "", "no tags 1 < 2")
    assert len(texts[8]) == 249_999 and all(r.n_chars == len(r.text) for r in out)
    assert extract_articles(spark.createDataFrame([], SCHEMA)).count() == 0


def test_wrappers_have_optional_and_repeated_parts(spark):
    pages = ["<main><p>a</p></main>", "<nav>x</nav><main><p>a</p><p>b</p></main>", "<main><section>a</section><section>b</section></main>"]
    rows = [(i, "http://a.example/", p, "x", 1) for i, p in enumerate(pages)]
    row = infer_wrappers(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.n_pages == 3 and "nav(#)?" in row.wrapper and row.places == ["main", "main>section"]
    merged = align(structure(pages[0])[2], structure(pages[1])[2])
    assert expression(merged) == "nav(#)? main(#+)" and article_places(merged) == ["main"]


def read_together(*pages):
    """Texts of pages that share a wrapper."""
    wrapper = structure(pages[0])[2]
    for page in pages[1:]:
        wrapper = align(wrapper, structure(page)[2])
    return [page_text(page, frozenset(article_places(wrapper))) for page in pages]


def test_layouts_of_one_host_are_read_each_by_its_own_places():
    pages = ["<body><div>teaser</div><article><p>a</p></article></body>", "<body><div><p>b</p></div></body>",
             "<body><article> </article><div>c</div></body>"]
    assert read_together(*pages) == ["a", "b", "c"]


def test_class_words_do_not_hide_the_page_or_its_article():
    pages = ['<body class="no-sidebar"><p>a</p><div class="sidebar">x</div></body>', '<main id="social"><p>b</p></main>',
             '<article class="sponsored">c</article>', '<div class="page with-left-sidebar"><p>d</p></div>']
    assert [read_together(page) for page in pages] == [["a"], ["b"], ["c"], ["d"]]


def test_hidden_elements_end_where_they_should():
    pages = {"a<svg class='x'/>b<p>c": "ab c", "a<iframe src='x'/><p>b": "a b", "a<script src='x'/><p>b": "a b",
             "<p>a</p><button><p>b</p><button>x</button>c": "a b c", "a<svg><g>x<svg/><svg>x</svg>x</g></svg>b": "ab",
             "a<iframe><p>b": "a b", "a<button-group>b</button-group>c": "abc", "a <math><mi>x</mi></math> b": "a x b",
             "a<script>x<p>x": "a", "a<textarea><!-- x</textarea>b": "ab", "a<select><option>x<option>x</select>b": "ab"}
    assert {page: read_together(page)[0] for page in pages} == pages
    assert read_together("<button><iframe>" * 20_000 + "a") == ["a"]


def test_template_text_is_told_from_slots_without_class_names(spark):
    """Compared with counting each text of a host by brute force."""
    notice, story = "We value your privacy", "<div><p>Story {0} begins here, at some length</p><p>and so ends story {0}</p></div>"
    page = f"<body><div class='x1'>{notice}</div>{story}<div>All rights reserved</div></body>"
    rows = [(i, "http://a.example/", page.format(i)) for i in range(5)] + [(5, "http://a.example/", f"<div>odd</div><article>{notice}</article>")]
    rows += [(i, "http://copies.example/", page.format(0)) for i in range(10, 14)]  # copies show no template
    rows += [(i, "http://two.example/", page.format(i)) for i in range(20, 22)] + [(i, None, page.format(i)) for i in range(30, 34)]
    out = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    bare = {i: read_together(html)[0] for i, _, html in rows}
    for i in range(5):
        texts = [f"Story {i} begins here, at some length", f"and so ends story {i}"]
        assert out[i] == " ".join(texts) and bare[i] == " ".join([notice, *texts, "All rights reserved"])
    assert {i: t for i, t in out.items() if i >= 5} == {i: t for i, t in bare.items() if i >= 5}
    assert out[5] == notice
