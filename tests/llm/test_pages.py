"""Page text, minimum cuts, URL verdicts and language identification."""

import itertools
import os
import random
import time

from pyspark.sql import functions as F

from telemetra.llm.html_text import extract_main_text, main_text, minimum_cut
from telemetra.llm.language_id import fit_dictionaries, identify_languages
from telemetra.llm.queries import URL_RULES, document_languages
from telemetra.llm.url_filter import Rule, judge_urls, train_url_model

# A made-up page with the usual surroundings of an article.
PAGE = """<!doctype html><html><head><title>Site &amp; more</title><style>p{}</style></head><body class="has-sidebar">
<div id="cookie-notice">We use cookies to make this site work better for all of our many readers.</div>
<header><h1>Daily Site</h1></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>
<div class="story"><h2>Caf&eacute; opens</h2><p>A long paragraph about the caf&eacute; that opened its doors
 today, <b>with
 music</b> and&nbsp;cake.<script>var x = "</p>";</script><p>It rained.</p><!-- <p>hidden</p> -->
<form><p>Subscribe now</p></form><table><tr><td>Coffee<td>2 &lt; 3</table></div>
<aside>Related stories that readers of this story have liked and shared with their friends lately</aside>
<section class="reader-comments"><p>I was there too and I must say that I did not like the music at all.</p></section>
<footer>&copy; Daily Site</footer>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == ("Café opens\nA long paragraph about the café that opened its doors today, with music "
                               "and cake.\nIt rained.\nCoffee\n2 < 3")


def test_names_of_wrappers_do_not_cost_the_article():
    """Made-up pages whose article stands in an element with a name that also marks boilerplate."""
    story = "<p>A long paragraph about the café that opened its doors today, with music and cake.</p>" * 4
    menu = '<div class="sidebar"><p>Other stories that our readers liked</p></div>'
    for wrapper in ("has-sidebar", "elementor-widget-theme-post-content"):
        assert main_text(f'<body><div class="{wrapper}">{story}{menu}</div></body>').count("café") == 4
        assert "Other" not in main_text(f'<body><div class="{wrapper}">{story}{menu}</div></body>')
    short = f'<div class="widget"><article>{story}</article></div>' + f"<footer>{'Terms and conditions of use. ' * 40}</footer>"
    assert main_text(short).count("café") == 4 and "Terms" not in main_text(short)


def test_titles_and_formulas_stay():
    """A made-up article with a header of its own and a formula, under the header of the site."""
    story = "<p>A long paragraph about the root of two, which no fraction equals, as was known early on.</p>" * 3
    formula = "<math><msqrt><mn>2</mn></msqrt><mo>≠</mo><mi>p</mi><annotation>\\sqrt 2</annotation></math>"
    page = (f'<body><header><p>The Daily Root</p></header><article><header class="entry-header"><h1>On roots</h1></header>'
            f"{story}<p>So {formula} holds for every fraction there is.</p><nav>Next story</nav></article></body>")
    text = main_text(page)
    assert text.startswith("On roots\n") and "So 2≠p holds" in text
    assert "Daily" not in text and "Next" not in text and "sqrt" not in text


def test_time_grows_with_the_page_alone():
    for unclosed in ("<div>some text ", "<p>some text</q></b></div></section>"):
        start = time.process_time()
        assert main_text("<article>" + unclosed * (2_000_000 // len(unclosed))).startswith("some text")
        assert time.process_time() - start < 60


def test_odd_pages(spark):
    pages = [(1, "u", None), (2, None, ""), (None, "u", "<p"), (4, "u", "<article>a &am b &amp c<br>d" + "<div>" * 3000),
             (5, "u", "<script>never closed"), (6, "u", "<article>" + "<p>word</p>" * 20000), (1, "u", None)]
    got = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert [r.text for r in got[:5]] == ["", "", "", "a &am b & c d", ""]
    assert all(r.n_chars == len(r.text) for r in got) and got[5].n_chars == 20000 * 5 - 1
    assert len(got) == 7


def test_cut_is_the_cheapest_labelling():
    pick = random.Random(4)
    for _ in range(60):
        n = pick.randint(1, 9)
        evidence, edges = [pick.randint(-9, 9) for _ in range(n)], [{} for _ in range(n)]
        for i, j in itertools.combinations(range(n), 2):
            if pick.random() < 0.4:
                edges[i][j] = edges[j][i] = pick.randint(1, 6)

        def cost(kept):
            return sum(abs(e) for e, k in zip(evidence, kept) if (e > 0) != k and e) + sum(
                c for i in range(n) for j, c in edges[i].items() if i < j and kept[i] != kept[j])

        assert cost(minimum_cut(evidence, edges)) == min(map(cost, itertools.product([True, False], repeat=n)))


def test_rules_and_trees(spark):
    urls = [(1, "HTTP://WWW.Example.NET/en/a?b"), (2, "http://a.net/x"), (3, "http://a.net"), (4, "http://notnet/x"),
            (5, "https://m.example.com/de/1#t"), (6, "https://x.org/fr/"), (7, None), (8, "no scheme"), (9, ""),
            (10, "http://example.net/en"), (11, "http://É.NET/\n?q"), (2, "http://a.net/x")]
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(
        spark.createDataFrame([(*u, "x") for u in urls], "page_id long, url string, rule string"), URL_RULES).collect()}
    assert got[1] == ("www.example.net", "/en/a", "example.net/en/", "allow")
    assert got[2] == ("a.net", "/x", "net/", "block")
    assert got[3][:3] == ("a.net", "", None) and got[4][2] is None
    assert got[5][2:] == ("example.com/de/", "block") and got[6][2:] == ("org/fr/", "allow")
    assert got[7][:3] == got[8][:3] == got[9][:3] == ("", "", None)
    assert got[10][2:] == ("net/", "block") and got[11][:3] == ("É.net", "/\n", "net/")
    none = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(none, URL_RULES).count() == 0


def test_trees_learn_from_labelled_urls(spark):
    """Made-up hosts: those with digits are blocked by rule, and the trees carry that to new ones."""
    rules = [Rule("block", f"x{i}77{i}.com/") for i in range(40)] + [Rule("allow", f"{c}site.com/") for c in "abcdefgh"]
    urls = [(i, f"http://x{i}77{i}.com/p") for i in range(80)]
    urls += [(100 + i, f"http://{c}site.com/p") for i, c in enumerate("abcdefghijklmnop")]
    got = {r.page_id: r.verdict for r in judge_urls(
        spark.createDataFrame(urls, "page_id long, url string"), rules).collect()}
    assert sum(got[i] == "block" for i in range(40, 80)) > 35
    assert sum(got[i] == "allow" for i in range(108, 116)) > 6


def test_suffix_statistics_cover_all_labelled_urls(spark):
    rows = [(f"http://a.s{i}/{j}", f"a.s{i}", f"/{j}", f"{j}", "block" if i % 2 else "allow") for i in range(30) for j in range(2)]
    rows += [("http://one.rule/", "one.rule", "/", "rule/", "block"), ("http://two.rule/", "two.rule", "/", "rule/", "block")]
    labelled = spark.createDataFrame(rows, "url string, host string, path string, rule string, verdict string")
    _, suffixes = train_url_model(labelled, sample_rows=10, trees=1)
    usual = 20 * 32 / 62
    got = {r.suffix: round(r.suffix_block_rate, 9) for r in suffixes.collect()}
    assert got == {f"s{i}": round((2 * (i % 2) + usual) / 22, 9) for i in range(30)}


def test_held_out_languages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    found = document_languages(spark, folder).join(truth, "doc_id").where("held_out")
    right, accepted = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")),
                                F.avg(F.col("accepted").cast("int"))).first()
    assert right > 0.95 and accepted > 0.97


def test_odd_texts_have_no_language(spark):
    texts = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "", "de"),
             (5, "12 !?", "en"), (6, "x " * 100000, None), (None, "the cat", "en")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    got = identify_languages(docs.select("doc_id", "text"), fit_dictionaries(docs)).collect()
    assert [r.lang_pred for r in got[:5]] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got) and len(got) == 7
    assert {r.lang_pred for r in identify_languages(docs.select("doc_id", "text"), {}).collect()} == {"und"}
