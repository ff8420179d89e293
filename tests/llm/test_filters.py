"""URL verdicts, page text, document statistics, quality models and language identification."""

import os
import random
import re
import time
import tracemalloc
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.llm import html_text, jobs, language_id, quality_model, quality_rules, statistics, url_filter

DATA = os.environ["TEST_DATA_DIR"]


def table(spark, name, size="sf0.1"):
    return spark.read.parquet(f"{DATA}/{size}/{name}.parquet")


def test_host_and_path(spark):
    urls = [None, "", "no scheme", "http://A.Com", "x://É.de/a?b/c", "http://h?q=://z/", "http://h/a#b?c", "://h/p", "a://b://c/d"]
    pages = spark.createDataFrame([(url, "old") for url in urls], "url string, HOST string")
    found = [(row.host, row.path) for row in url_filter.with_host_and_path(pages).select("host", "path").collect()]
    expected = [("", "")] * 3 + [("a.com", ""), ("É.de", "/a"), ("h", ""), ("h", "/a"), ("h", "/p"), ("b:", "//c/d")]
    assert found == expected


def test_longest_rule_wins_and_mined_tokens_judge_the_rest(spark):
    rules = jobs.URL_RULES
    urls = {
        "http://a.com/de/1": ("com/", "allow"),
        "http://mycom/x": (None, "allow"),
        "http://a.example.com/en/1": ("example.com/en/", "block"),
        "http://www.example.com/en/1": ("www.example.com/en/", "allow"),
        "http://x.www.example.com/en/": ("www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("com/", "allow"),
        "http://b.net/es/": ("net/es/", "block"),
        "http://q.net/es": (None, "allow"),  # net and es are the rule's own words, which teach nothing
        "http://q.com": (None, "allow"),
    }
    # Made-up spam hosts that the rules block, and one that only shares its words with them.
    spam = {f"http://pills{i}.cheap.net/fr/{i}": ("net/fr/", "block") for i in range(30)}
    other = {"http://cheap.org/": (None, "block")}
    pages = spark.createDataFrame([(url,) for url in [*urls, *spam, *other]] + [(None,)], "url string")
    found = {row.url: (row.rule, row.verdict) for row in url_filter.with_verdicts(pages, rules).collect()}
    assert found == urls | spam | other | {None: (None, "allow")}
    assert url_filter.with_verdicts(pages.limit(0), rules).count() == 0


def test_mined_combinations_equal_a_plain_count(spark):
    # Made-up tokens; a and b together, and c alone, go with a block.
    r = random.Random(2)
    baskets = [sorted(r.sample("abcdef", r.randint(0, 4))) for _ in range(400)]
    judged = [(tokens, "c" in tokens or {"a", "b"} <= set(tokens)) for tokens in baskets]
    expected = []
    for size in (1, 2, 3):
        for found in map(set, combinations("abcdef", size)):
            labels = [blocked for tokens, blocked in judged if found <= set(tokens)]
            if sum(labels) >= 0.05 * len(judged) and sum(labels) >= 0.95 * len(labels) and not any(e <= found for e in expected):
                expected.append(found)
    mined = url_filter.mine_blocked_combinations(spark.createDataFrame(judged, "tokens array<string>, blocked boolean"), 0.05, 0.95)
    assert mined == [sorted(tokens) for tokens in expected] == [["c"], ["a", "b"]]


def test_combinations_are_matched_whole(spark):
    known = [["a", "b"], ["a", "c", "d"], ["e"]]
    rows = [(t.split(),) for t in ("a", "b a", "c a", "d x c a", "x e", "")]
    found = spark.createDataFrame(rows, "t array<string>").select(url_filter.has_combination(F.col("t"), known)).collect()
    assert [row[0] for row in found] == [False, True, False, True, True, False]


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/a>b">Menu</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy this, now. Or that.</div>
%s<div class="cookie-notice">We use cookies.</div><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("<article><h1>Head &amp; line</h1><p><b>One.<br><p>Two\n  three&nbsp;four</p>tail</article>", "Head & line\nOne.\nTwo three four\ntail"),
        ("<article><p>Kept</p><section id='comments'><p>A reader's view.</p></section><form>Name</form></article>", "Kept"),
        ("<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>x<i>y</i>z</article>", "a\nb\nc\nd\nxyz"),
        ("<article>a &lt;b&gt; &#233; &am &amp c <br>d</article>", "a <b> é &am & c d"),
        ("<article></article>", ""),
        ("<article><p>cut off <a href=", "cut off"),
        ("<div><p>" + "Long text, with marks. " * 9 + "</p><p>More of it, too.</p></div>", ("Long text, with marks. " * 9).strip() + "\nMore of it, too."),
    ],
)
def test_main_text(body, expected):
    assert html_text.main_text(PAGE % body) == expected


# Made-up prose for the pages below.
PROSE = "The river rose in the night, and the mill stood still; nobody had seen it so high. By noon the road was gone. " * 3
PARAGRAPH, CARD = f"<p>{PROSE}</p>", "<article><h3>Other story</h3><p>A short look at it, with a mark.</p></article>"
LINES = PROSE.strip()


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (f"<div class='story'><h1>High water at the old mill</h1>{PARAGRAPH * 4}</div>{CARD * 6}", ["High water at the old mill", *[LINES] * 4]),
        (f"{CARD * 3}<div><div><h1>High water</h1></div><div class='text'>{PARAGRAPH * 3}</div></div>{CARD * 3}", ["High water", *[LINES] * 3]),
        (
            f"<div><a href='/'>Start</a></div><div><h1>High water</h1>{PARAGRAPH}<h2>Lost</h2><ul><li>a road<li>two boats</ul>{PARAGRAPH}<table><tr><td>3 m</table></div>",
            ["High water", LINES, "Lost", "a road", "two boats", LINES, "3 m"],
        ),
        (f"<div><h1>High water</h1><div>{PROSE}</div><ul><li>a road</ul></div>", ["High water", LINES, "a road"]),
        (
            f"<div><div><h2>One</h2>{PARAGRAPH * 20}</div><div><h2>Two</h2>{PARAGRAPH}<ul><li>a boat</ul></div></div>",
            ["One", *[LINES] * 20, "Two", LINES, "a boat"],
        ),
        (f"<main><section><h2>A</h2>{PARAGRAPH * 9}</section><section><h2>B</h2><ul><li>b</ul></section></main>{CARD}", ["A", *[LINES] * 9, "B", "b"]),
    ],
)
def test_main_text_of_pages_built_from_divs(body, expected):
    assert html_text.main_text(PAGE % body).split("\n") == expected


@pytest.mark.parametrize(
    "around",
    [
        "<div class='content has-sidebar'>%s</div>",
        "<div class='search-enabled'>%s<div class='sidebar'>Side</div></div>",
        "<form action='/'>%s<button>Go</button></form>",
        "<form><div class='menu'><div>%s</div></div></form>",
        "%s<div id='comments'>" + f"<p>I saw it too. {PROSE}</p>" * 9 + "</div>",
    ],
)
def test_wrappers_do_not_hide_the_page(around):
    for page in (f"<article><h1>High water</h1>{PARAGRAPH * 2}</article>", f"<div><h1>High water</h1>{PARAGRAPH * 2}</div>"):
        assert html_text.main_text(PAGE % (around % page)).split("\n") == ["High water", LINES, LINES]


@pytest.mark.parametrize("page", ["<div>" * 100_000 + "text", "<!x" * 350_000, "<span>" * 100_000 + "<div></section></b>" * 20_000])
def test_markup_without_end_takes_little_time_and_memory(page):
    tracemalloc.start()
    start = time.process_time()
    html_text.main_text(page)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert time.process_time() - start < 20  # tracing memory takes most of it
    assert peak < 200_000_000


def test_main_text_of_odd_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "just text"), (3, "just text"), (4, "<" * 50000)], "page_id long, html string")
    found = html_text.with_main_text(pages).orderBy("page_id").collect()
    assert [row.text for row in found][:4] == ["", "", "just text", "just text"]
    assert all(row.n_chars == len(row.text) for row in found)
    assert html_text.with_main_text(pages.limit(0)).count() == 0


def test_main_text_holds_every_paragraph_of_the_article(spark):
    pages = table(spark, "pages", "sf0.01")
    for row in html_text.with_main_text(pages).collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        plain = re.sub(r"\s+", "", re.sub("<[^>]*>", "", article).replace("&amp;", "&").replace("&quot;", '"'))
        assert re.sub(r"\s+", "", row.text) == plain


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return [len(words), sum(map(len, words)), n_symbols, sum(line in lines[:i] for i, line in enumerate(lines)), len(covered)]


def test_statistics_equal_a_plain_count(spark):
    texts = [None, "", " \n ", "a", "a a a", "a a a a", "a b c a b c", "x\xa0y #1\n\nx\xa0y #1\n x", "é|<b> é|<b> q é|<b> é|<b> q é", "\x1c \x85"]
    texts += [row[0] for row in table(spark, "documents", "sf0.01").filter("length(text) < 3000").select("text").limit(100).collect()]
    assert [statistics.text_statistics(text)[0] for text in texts] == [plain_statistics(text) for text in texts]
    n_distinct = 3_000_000
    ids = np.array([5, 6, 7, 1, 5, 6, 7, 2_999_999])
    assert statistics._words_in_repeated_windows(ids, n_distinct) == 6


def auc(labels, scores):
    ranks = np.argsort(np.argsort(scores))
    n = labels.sum()
    return (ranks[labels == 1].sum() - n * (n - 1) / 2) / (n * (len(labels) - n))


def test_trees_learn_a_rule_and_descend_as_arrays():
    r = np.random.default_rng(2)
    rows = r.random((3000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)).astype(float)
    model = quality_model.fit_trees(rows[:2000], labels[:2000])
    assert auc(labels[2000:], model.scores(rows[2000:])) > 0.97
    i, total = 2500, model.base
    for feature, threshold, value in zip(model.feature, model.threshold, model.value):
        node = 0
        for _ in range(model.depth):
            node = 2 * node + 1 + (rows[i, feature[node]] > threshold[node])
        total += value[node]
    assert model.scores(rows[i : i + 1])[0] == pytest.approx(1 / (1 + np.exp(-total)))


def test_a_model_without_both_labels_gives_one_score():
    rows = np.zeros((5, 2))
    assert len(set(quality_model.fit_trees(rows, np.ones(5)).scores(rows))) == 1
    assert quality_model.fit_trees(rows[:0], np.ones(0)).scores(rows)[0] == pytest.approx(0.5)


def test_quality_scores_on_held_out_documents(spark):
    scored = jobs.quality_scores(spark, f"{DATA}/sf0.1").filter("held_out").join(table(spark, "labels"), "doc_id").toPandas()
    assert auc(scored["quality"].to_numpy(), scored["score"].to_numpy()) > 0.95
    assert (scored["predicted"] == (scored["score"] >= 0.3)).all()
    assert scored["score"].between(0, 1).all()
    assert (scored["predicted"] == scored["quality"]).mean() > 0.95


def test_quality_rules_find_poor_documents_and_keep_good_ones(spark):
    judged = jobs.quality_verdicts(spark, f"{DATA}/sf0.1").filter("not base_failed").join(table(spark, "labels"), "doc_id").toPandas()
    good = judged["quality"] == 1
    assert judged["kept"][good].mean() > 0.98
    assert judged["kept"][~good].mean() < 0.2


def test_rules_are_readable_and_in_order(spark):
    rules = [(quality_rules.Condition("a", True, 2.0), quality_rules.Condition("b", False, 1.0)), (quality_rules.Condition("b", True, 5.0),)]
    rows = spark.createDataFrame([(3.0, 1.0), (3.0, 9.0), (0.0, 0.0)], "a double, b double")
    found = [row[0] for row in rows.select(quality_rules.first_rule(rules)).collect()]
    assert found == ["a > 2 and b <= 1", "b > 5", None]
    assert quality_rules.learn_rules({"a": np.zeros(0)}, np.zeros(0, bool)) == []


def test_language_of_held_out_documents(spark):
    found = jobs.languages(spark, f"{DATA}/sf0.1").filter("held_out").join(table(spark, "documents"), "doc_id").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.97
    assert found["score"].between(0, 1).all()
    assert found["rejected"].mean() < 0.01


@pytest.mark.parametrize(("size", "longest"), [("sf0.01", 1_000_000), ("sf0.1", 1_000_000), ("sf0.1", 700)])
def test_texts_in_an_unlearned_language_are_rejected(spark, size, longest):
    docs = table(spark, "documents", size)
    model = language_id.train(docs.filter(F.length("text") < longest))
    # Made-up prose in a language that the tables do not have.
    short = "Река поднялась ночью, мельница стояла."
    long = "Река поднялась ночью, и мельница стояла; никто не видел такой высокой воды. К полудню дорога исчезла под водой. " * 15
    assert model.predict([short, short * 3, long[:500], long])[2] == [True] * 4
    own = [row[0] for row in docs.filter("length(text) > 400").select("text").limit(200).collect()]
    for length in (40, 150, 400):
        assert np.mean(model.predict([text[:length] for text in own])[2]) < 0.03


def test_odd_rows_have_defined_results(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "123 ... !", None), (4, "один два три", None), (4, "один два три", None), (5, "the cat and the dog " * 5000, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1), (5, None)], "doc_id long, quality int")
    found = language_id.with_languages(docs, language_id.train(docs)).orderBy("doc_id").collect()
    assert [row.lang_pred for row in found] == ["und", "und", "und", "en", "en", "en"]
    assert [row.rejected for row in found][:3] == [True] * 3
    nothing = docs.limit(0)
    assert language_id.with_languages(docs, language_id.train(nothing)).filter("lang_pred = 'und' and rejected").count() == 6
    model = quality_model.train(docs, labels)
    assert quality_model.with_scores(docs, model).filter("score between 0 and 1").count() == 6
    assert quality_model.with_scores(nothing, model).count() == 0
    judged = quality_rules.with_verdicts(docs, quality_rules.train(docs, labels))
    assert {row.doc_id: row.kept for row in judged.collect()} == {1: False, 2: False, 3: False, 4: False, 5: False}
