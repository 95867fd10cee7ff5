"""Quality rules, toxicity, personal data and article extraction on small made-up inputs."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens.llm.html import extract_articles, page_blocks
from cohortlens.llm.pii import candidates, find_personal_data, finder, made_up_examples, redact, strict_spans
from cohortlens.llm.quality import judge_documents, keep_good, text_statistics
from cohortlens.llm.toxicity import score_toxicity

WORDS = "river stone under bright window garden table letter morning silver quiet paper".split()


def sentence(pick, n):
    return " ".join(pick.choice(WORDS) for _ in range(n))


def repeated_words(words):
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    return len({i + k for found in places.values() if len(found) > 1 for i in found for k in range(8)})


def test_text_statistics_equal_brute_force(spark):
    pick = random.Random(1)
    texts = [None, "", " \n\t ", "one", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 50, " lead\x0bing  é# ü$ \n\nline\nline\n \nline"]
    texts += [" ".join(pick.choice("abc") for _ in range(pick.randrange(120))) for _ in range(40)] + [sentence(pick, 30_000)]
    rows = text_statistics(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), repeated_words(words))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_learned_rules_reject_junk_and_keep_clean_documents(spark):
    pick = random.Random(2)
    clean = lambda: " ".join("".join(pick.choice("aeiorstlnm") for _ in range(pick.randint(2, 8))) for _ in range(60))
    rows = [(i, re.sub(" ", "## ", clean()) if i % 4 == 0 else clean()) for i in range(800)] + [(None, clean()), (900, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 800, 2)] + [(1, None), (None, 0)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in judge_documents(docs, labels).collect()}
    assert {i for i in range(800) if kept[i]} == {i for i in range(800) if i % 4}
    assert kept[None] and not kept[900]
    assert keep_good(docs, labels).count() == 601
    assert judge_documents(docs, labels.limit(0)).where("kept").count() == 801
    assert judge_documents(docs.limit(0), labels).count() == 0


def test_each_row_is_judged_by_itself(spark):
    good = [" ".join(f"{word}{i}" for i in range(30)) for word in ("stone", "river", "cloud")]
    docs = spark.createDataFrame([(None, good[0]), (None, "short"), (None, good[1]), (3, good[2]), (3, "short")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert sorted(r.text for r in keep_good(docs, labels).collect()) == sorted(good)


def test_toxicity_on_held_out_rows(spark):
    pick = random.Random(3)
    coined = ["grobnak", "velzit"]  # words that only labels can teach
    rows = [(i, sentence(pick, 40) + (" " + pick.choice([*coined, "idiot", "scum"]) + " " + sentence(pick, 5) if i % 5 == 0 else "")) for i in range(1000)]
    docs = spark.createDataFrame([*rows, (None, None), (2000, ""), (0, rows[0][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1000)] + [(5, None)], "doc_id long, toxic int")
    found = score_toxicity(docs, labels, may_learn=F.col("doc_id") < 700).collect()
    assert len(found) == 1003 and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.doc_id is not None and 700 <= r.doc_id < 1000]
    assert sum((r.score >= 0.5) == (r.doc_id % 5 == 0) for r in held) >= 0.97 * len(held)
    assert all(r.score < 0.5 for r in found if r.doc_id in (None, 2000))
    assert score_toxicity(docs.limit(0), labels.limit(0), F.lit(True)).count() == 0


# The personal data in these texts is made up for the test.
@pytest.mark.parametrize(
    "text, found",
    [
        ("write to a.b@c-d.example.com, now", ["a.b@c-d.example.com"]),
        ("x@y z@@a.b p@q@r.s", ["q@r.s"]),
        ("a@b.com_c@d.ee", ["a@b.com", "_c@d.ee"]),
        ("at 10.0.0.255 not 10.0.0.256", ["10.0.0.255"]),
        ("card 4111 1111 1111 1111, not 4111 1111 1111 1112", ["4111 1111 1111 1111"]),
        ("+1 (415) 555-2671 or +12 34", ["+1 (415) 555-2671"]),
        ("", []),
    ],
)
def test_strict_patterns(text, found):
    assert [text[a:b] for a, b, _ in strict_spans(text)] == found


# The addresses and numbers in these texts are made up for the test.
@pytest.mark.parametrize(
    "text, span, kind",
    [
        ("ask JOHN (AT) EXAMPLE (DOT) COM now", "JOHN (AT) EXAMPLE (DOT) COM", 0),
        ("ask john AT example.com now", "john AT example.com", 0),
        ("call 4 1 5 5 5 5 2 6 7 1 now", "4 1 5 5 5 5 2 6 7 1", 3),
        ("card 41 11 11 11 11 11 11 12 now", "41 11 11 11 11 11 11 12", 2),
    ],
)
def test_unusual_spellings_are_proposed(text, span, kind):
    start = text.index(span)
    assert (start, start + len(span), kind) in set(candidates(text))


def test_trees_find_unseen_examples_and_little_else():
    right = wrong = planted = 0
    for text, span in made_up_examples(600, seed=99):
        spans = {(a, b, kind) for a, b, kind, _ in finder().find(text)}
        planted += span is not None
        hit = span is not None and any(a < span[1] and span[0] < b for a, b, _ in spans)
        right += hit
        wrong += len(spans) > hit
    assert right >= 0.8 * planted
    assert wrong <= 0.1 * 600


def test_long_texts_full_of_numbers():
    # Invented numbers: one endless run of digits, and many addresses among other numbers.
    assert strict_spans("7" * 200_000) == []
    many = finder().find("see 10.0.0.1 or 415 555 0100 or " * 2_000)
    assert sum(strict for *_, strict in many) == 2_000
    assert all(a[1] <= b[0] for a, b in zip(many, many[1:]))


def test_personal_data_is_redacted(spark):
    docs = spark.createDataFrame([(1, "ask é a.b@c.example at 10.1.2.3", "x"), (2, None, None), (3, "", "x"), (4, "no data", "x")], "doc_id int, text string, spans string")
    spans = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert [(s.kind, s.start, s.end, s.strict) for s in spans[1]] == [("email", 6, 19, True), ("ip", 23, 31, True)]
    assert not spans[2] and not spans[3] and not spans[4]
    clean = redact(docs)
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {1: "ask é [EMAIL] at [IP]", 2: None, 3: "", 4: "no data"}


def page(site, i, body):
    """A made-up page of one of two layouts, with menus and notices around the article."""
    if site == "a":
        return f"<html><head><title>t{i}</title></head><body><nav><a>menu {i}</a></nav><article><h1>Title {i}</h1>{body}<div>Read more on our site</div></article><footer>f {i}</footer></body></html>"
    return f"<body><div class='top'>Site B</div><div class='content'><h2>Title {i}</h2>{body}</div><div class='comments'><p>nice {i}</p></div><form>go {i}</form><script>x='<p>no</p>'</script></body>"


def test_articles_of_two_layouts(spark):
    rows, want = [], {}
    for i in range(40):
        site = "ab"[i % 2]
        rows.append((i, f"https://{site}.example.com/{i}", page(site, i, f"<p>First &amp; \n {i}<p>Second&nbsp;<b>part</b> {i * 7}</p>"), "old"))
        want[i] = f"Title {i}\nFirst & {i}\nSecond part {i * 7}"
    rows += [(100, None, None, None), (101, "bad url", "", None), (102, "https://c.example.com/", "<p>Only page", None)]
    want |= {100: "", 101: "", 102: "Only page"}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    assert {r.page_id: r.text for r in extract_articles(pages).collect()} == want
    assert extract_articles(pages.limit(0)).count() == 0


def test_copies_of_one_page_keep_their_text(spark):
    same = page("a", 1, "<p>Always the same</p>")
    pages = spark.createDataFrame([(i, "https://a.example.com/x", same) for i in range(8)], "page_id long, url string, html string")
    assert all("Always the same" in r.text for r in extract_articles(pages).collect())


def test_broken_markup_is_read():
    assert [text for _, text in page_blocks("a < b <p>one<br>two<!-- no --></div><li>x<li>y <a href='<p>'>z</a><script>never closed")] == ["a < b", "one two", "x", "y z"]


def texts_of(spark, bodies, host="https://h.example.com"):
    """The article texts of made-up pages of one host, in order."""
    pages = spark.createDataFrame([(i, f"{host}/{i}", body) for i, body in enumerate(bodies)], "page_id long, url string, html string")
    return [r.text for r in extract_articles(pages).orderBy("page_id").collect()]


def test_words_in_names_alone_drop_no_article(spark):
    wide = [f"<body class='no-sidebar'><div class='elementor-widget title'>Head {i}</div><div class='elementor-widget text'>Long text of page {i}</div></body>" for i in range(6)]
    assert texts_of(spark, wide) == [f"Head {i}\nLong text of page {i}" for i in range(6)]
    some = [f"<div>Text of page number {i}, long enough</div>" + (f"<div class='related-work'>Work {i}</div>" if i in (1, 2, 4) else "") for i in range(6)]
    assert texts_of(spark, some)[1] == "Text of page number 1, long enough\nWork 1"
    assert texts_of(spark, [f"<form id=page><p>All of page {i}</p></form>" for i in range(4)])[2] == "All of page 2"


def test_headings_beside_the_content_stay(spark):
    bodies = [f"<body><div class=title>Head {i}</div><div class=content><p>{'long text ' * 20}{i}</p></div></body>" for i in range(6)]
    assert all(text.startswith(f"Head {i}\nlong text") for i, text in enumerate(texts_of(spark, bodies)))


def test_copies_make_no_template_but_repeated_notices_do(spark):
    notice = "<p>Reprinted by permission</p>"
    quoted = f"<article><p>One story told in full</p><blockquote>Its only quote</blockquote>{notice}</article>"
    bodies = [f"<article><p>Another story, number {i}</p>{notice}</article>" for i in range(17)] + [quoted] * 3
    texts = texts_of(spark, bodies)
    assert texts[-1] == "One story told in full\nIts only quote"
    assert texts[0] == "Another story, number 0"


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a<svg width='1'/>b</p><p>c<svg><path/></svg>d", ["ab", "cd"]),
        ("<datalist><option>x<option value=y></datalist><p>a", ["a"]),
        ("<head><title>t</title><meta charset=utf-8><p>a", ["a"]),
        ("<p>a<svg><p>b<object>c", ["a", "bc"]),
        ("<p>a<script>b<p>c", ["a"]),
    ],
)
def test_elements_without_end_tag_end_where_html_ends_them(html, texts):
    assert [text for _, text in page_blocks(html)] == texts


def test_a_marked_teaser_does_not_replace_the_story(spark):
    story = "A story told at length, part {i}, with many words of its own and no mark around it"
    bodies = [f"<div><p>{story.format(i=i)}</p></div><article class=teaser><p>Next: {i}</p></article>" for i in range(12)]
    for i, text in enumerate(texts_of(spark, bodies, "https://b.example.com")):
        assert story.format(i=i) in text


def test_only_headers_of_articles_stay(spark):
    bodies = [f"<header><p>Today is day {i}</p></header><article><header><h1>Title {i}</h1></header><p>Story number {i}</p></article>" for i in range(5)]
    assert texts_of(spark, bodies, "https://c.example.com") == [f"Title {i}\nStory number {i}" for i in range(5)]
    plain = [body.replace("article>", "div>").replace("<header><h1>", "<h1>").replace("</h1></header>", "</h1>") for body in bodies]
    assert texts_of(spark, plain, "https://d.example.com") == [f"Title {i}\nStory number {i}" for i in range(5)]


def test_names_decide_on_hosts_with_too_few_pages(spark):
    body = "<div><p>The only story of this host, long enough to be most of its page</p></div><div class=comments><p>First!</p></div><div id=sidebar>Links</div>"
    assert texts_of(spark, [body], "https://e.example.com") == ["The only story of this host, long enough to be most of its page"]
    assert texts_of(spark, ["<div class=widget><p>All of it is in a widget</p></div>"], "https://f.example.com") == ["All of it is in a widget"]
