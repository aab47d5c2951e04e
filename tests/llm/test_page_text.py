import html
import re

from ingestkit.llm.page_text import Token, align, fold_repeats, main_text

# made-up page templates; what a reader came for is marked with *
PAGE = """<html><head><title>t</title><script>var a = "</p><article>";</script></head><body><header>Site</header><nav><ul><li>menu</li></ul></nav>{ad}
<{tag}><h1>*Title {i} &amp; more</h1><p>*First <b>bold</b>
 text<br>*line<p>*Second &lt;p&gt; caf&eacute;</p><div class="share-bar">share</div>{extra}</{tag}>
<div class="comments"><p>reader says</p></div><form><p>sign up</p></form><footer>&copy; site</footer></body></html>"""


def test_templates(spark):
    rows = []
    for i in range(40):
        tag = ("article", 'div class="post"')[i % 2]
        page = PAGE.format(i=i, tag=tag, ad="<div class='ad'>buy</div>" * (i % 3 == 0), extra="<ul><li>*item</li></ul>" * (i % 5 == 0 and i % 2 == 0))
        rows.append((i, f"https://host{i % 2}.example/{i}", page.replace(f"</{tag}>", f"</{tag.split()[0]}>")))
    rows += [(100, None, None), (101, "https://host0.example/x", ""), (102, "bad url", "<p>*only"), (102, "bad url", "<p>*only")]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows)
    for r in found:
        expected = {100: "", 101: "", 102: "*only"}.get(r.page_id, f"*Title {r.page_id} & more *First bold text *line *Second <p> café" + " *item" * (r.page_id % 10 == 0))
        assert (r.text, r.n_chars) == (expected, len(expected))


def test_every_template_of_a_host_and_all_parts_of_an_article(spark):
    # made-up pages: one host, or none, with five templates and an article that is mostly a list, a quote and a table
    inner = "<h1>Title {i}</h1><p>" + "word " * 10 + "<ul><li>" + "item " * 15 + "</ul><blockquote>" + "said " * 15 + "</blockquote><table><tr><td>" + "cell " * 15 + "</table>"
    outer = ["<article>{}</article>", "<div class=post>{}</div>", "<div class='w-1/2'><section>{}</section></div>", "<div id=entry>{}</div><div class=about>about us</div>", "{}"]
    pages = [(i, url, "<body><nav>menu</nav>" + outer[i % 5].format(inner.format(i=i)) + "<footer>end</footer></body>")
             for i, url in enumerate(["https://host.example/a"] * 20 + [None] * 20)]
    for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect():
        assert r.text == f"Title {r.page_id} " + ("word " * 10 + "item " * 15 + "said " * 15 + "cell " * 15).strip()


def test_articles_of_the_tables(spark, tables):
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    found = {r.page_id: r.text for r in main_text(pages).collect()}
    for r in pages.collect():
        article = re.search(r"<article>(.*?)</article>", r.html, re.DOTALL)[1]
        assert re.sub(r"\s", "", found[r.page_id]) == re.sub(r"\s", "", html.unescape(re.sub(r"<[^>]+>", "", article)))


def test_empty_table(spark):
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string, host int")).count() == 0


def slots(tokens):
    return [(t.slot, t.fixed, t.pages) for t in tokens]


def test_alignment_marks_fixed_optional_and_repeated_tokens():
    page = lambda *tokens: fold_repeats(Token(slot, text, 1, 10) for slot, text in tokens)
    wrapper = align(page(("top", 1), ("text", 2), ("end", 3)), page(("top", 1), ("ad", 4), ("text", 5), ("list", 6), ("text", 7), ("list", 8), ("end", 3)))
    assert slots(wrapper) == [("top", 1, 2), ("ad", 4, 1), ("text", None, 2), ("list", None, 1), ("end", 3, 2)]
    assert slots(align(wrapper, page(("top", 1), ("end", 9)))) == [("top", 1, 3), ("ad", 4, 1), ("text", None, 2), ("list", None, 1), ("end", None, 3)]


def test_wrapper_tells_text_from_template(spark):
    # made-up pages: most of each page is the same, and names such as market-share leave open what they hold
    about = "<div class=about>" + "We write about trade. " * 40 + "</div>"
    text = "<div class=story><p>Story {i}<div class=market-share>Share of firm {i}</div><section id=notice-period>{i} weeks</section><div class=share-price-tip>Tell a friend</div><div class=share-bar>Share {i}</div></div>"
    pages = [(i, "https://host.example/a", f"<body>{about}{text.format(i=i)}</body>") for i in range(30)]
    copy = "<body><div class=entry>Same text</div><div class=market-share>Same share</div></body>"
    pages += [(i, "https://copies.example/a", copy) for i in range(100, 105)]
    for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5)).collect():
        i = r.page_id
        assert r.text == ("Same text Same share" if i >= 100 else f"Story {i} Share of firm {i} {i} weeks")
