"""Classifiers, quality rules, web pages and chat formatting on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wheelstats.llm import chat, html, quality, rules, toxicity

WORDS = "river stone garden window morning letter winter music paper bridge silver market".split()


def prose(chance, count=60):
    return " ".join(chance.choice(WORDS) + chance.choice(["", "", ",", "."]) for _ in range(count))


def accuracy(rows, fold=3):
    """Share of held-out rows (every third id) on the right side of one half."""
    held = [row for row in rows.collect() if row["doc_id"] % fold == 0]
    return sum((row["s"] >= 0.5) == (row["label"] == 1) for row in held) / len(held)


def test_quality_on_held_out_rows(spark, frame):
    chance = random.Random(5)
    bad = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", "### "), lambda t: " ".join(w + " " + w for w in t.split()[:9] * 3)]
    texts = [prose(chance) if k % 2 else chance.choice(bad)(prose(chance)) for k in range(1, 400)]
    rows = frame([*texts, None, ""])
    labels = rows.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    model = quality.fit(rows, labels.filter("doc_id % 3 != 0").union(spark.createDataFrame([(1, None), (2, 9)], "doc_id long, label long")))
    scored = rows.withColumn("s", model.score("text")).join(labels, "doc_id")
    assert accuracy(scored.filter("doc_id < 400")) == 1
    assert scored.filter("s between 0 and 1").count() == len(texts) + 2
    one_class = quality.fit(rows, labels.filter("label = 1"))
    assert rows.filter(one_class.score("text") < 0.5).count() == 0
    assert quality.fit(rows, labels.limit(0)).score("text") is not None


@pytest.mark.parametrize("own_words", [2, 0])
def test_toxicity_on_held_out_rows(spark, frame, own_words):
    """Insults are made up for the test; one word is in no lexicon and learnt from labels."""
    chance = random.Random(6)
    insults = ["you idiot", "worthless clown", "such a moron", "grumblewort"]
    names = ["".join(chance.choices("bdfgklmnprst", k=12)) for _ in range(1800)]  # texts differ in their rare words
    texts = [
        " ".join([prose(chance), *names[2 * k : 2 * k + own_words], chance.choice(insults) if k % 4 == 3 else "", prose(chance, 9)])
        for k in range(899)
    ]
    rows = frame([*texts, None, ""])
    labels = rows.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("label"))
    model = toxicity.fit(rows, labels.filter("doc_id % 3 != 0"))
    scored = rows.withColumn("s", model.score("text")).join(labels, "doc_id").filter("doc_id < 900")
    assert accuracy(scored) == 1
    assert rows.filter(model.score("text") >= 0.5).filter("text is null or text = ''").count() == 0
    nothing = toxicity.fit(rows.limit(0), labels)
    assert rows.filter(nothing.score("text") >= 0.5).count() == 0


def test_only_near_copies_of_one_class_count_once(spark, frame):
    chance = random.Random(9)
    footer = " Redistribution notwithstanding merchantability disclaimers"
    texts = [prose(chance, 200) + footer for _ in range(40)]
    copies = [text.replace("river", "lake", 2) for text in texts]
    rows = frame([*texts, *copies, *texts])
    for toxic, count in ((F.lit(True), 40), (F.col("doc_id") > 80, 80)):
        chosen = rows.select("doc_id", toxic.alias("toxic"))
        assert toxicity.examples(rows, chosen, "doc_id").count() == count


def plain_measures(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    hit = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    symbols = len(re.findall("[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(hit)


def test_measures_equal_plain_python(frame):
    chance = random.Random(7)
    texts = ["".join(chance.choice(["a", "bé", "# ", " ", "\n", "\x0b", "\xa0"]) for _ in range(chance.randrange(300))) for _ in range(200)]
    texts += [None, "", "\n\n", "a b c d e f g h " * 2, "a " * 9, "x " * 8, "one two three four five six seven " * 400]
    rows = frame(texts).select("doc_id", *[value.alias(name) for name, value in rules.measures("text").items()])
    assert [tuple(row)[1:] for row in rows.orderBy("doc_id").collect()] == [plain_measures(text) for text in texts]


def test_verdict_does_not_depend_on_the_order(frame):
    chance = random.Random(8)
    texts = [prose(chance), prose(chance) * 2, "too short", None, prose(chance).replace(" ", " ## "), "a\n" * 60]
    rows, measured = frame(texts), rules.measures("text")
    order = rules.ordered(rows)
    assert sorted(rule.name for rule in order) == sorted(rule.name for rule in rules.RULES)
    verdicts = rows.select(*[rules.verdict(x, measured) for x in (order, rules.RULES, rules.RULES[::-1])]).collect()
    assert [row[0] for row in verdicts] == [True, False, False, False, False, False]
    assert all(len(set(row)) == 1 for row in verdicts)


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var x="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><a href="/">Home page of the whole site with a long name</a></nav>
<div class="cookie-notice">We use cookies.</div><div id="main{n}" class="post-{n} wide"><h2>Caf&eacute; &amp; more</h2>
<p title="a > b">First<br>line  <b>bold</b>.<p>Second &lt;p&gt;<ul><li>one<li>two</ul><form><p>Your name</form></div>
<div class="comments"><p>Nice article!</div><aside>Side</aside><footer>End</footer>"""
TEXT = "Café & more\n\nFirst line bold.\n\nSecond <p>\n\none\n\ntwo"


def test_pages_of_a_host_share_their_place(spark):
    """The last page is nearly all comments, but its host's other pages show where the text is."""
    pages = [(k, f"https://a.test/{k}", PAGE.replace("{n}", str(k))) for k in range(4)]
    short = '<body><div class="post-9"><p>Hi.</div><div><p>' + "Some other words here. " * 20 + "</div>"
    rows = [*pages, (9, "https://a.test/9", short), (10, None, None), (11, "https://b.test", ""), (12, "x", "<nav>a</nav>"), (13, "x", "plain &amp; text")]
    frame = spark.createDataFrame(rows, "page_id int, url string, html string").withColumn("path", F.lit(1))
    got = {row["page_id"]: row["text"] for row in html.extract(frame).collect()}
    assert got == {**{k: TEXT for k in range(4)}, 9: "Hi.", 10: "", 11: "", 12: "", 13: "plain & text"}


@pytest.mark.parametrize(
    "page",
    [
        '<body class="has-sidebar"><article><p>{}</article>',
        '<body><div class="right-sidebar"><p>{}<article></article></div>',
        '<body><main id="search"><article class="comments-open"><p>{}</article></main>',
    ],
)
def test_names_do_not_set_articles_aside(page):
    page = page.format("Text.") + '<div class="sidebar"><p>Other</div>'
    assert [text for _, text, _ in html.blocks(page)] == ["Text."]


def test_an_article_in_two_containers_stays_whole(spark):
    """Both from the pages of a host together and from a single page."""
    menu = '<div class="top"><a href="/">' + "Menu " * 30 + "</a></div>"
    page = f'<body>{menu}<div class="post"><div class="lead"><p>{"l" * 40}</div><div class="text"><p>{"t" * 60}</div></div>'
    rows = spark.createDataFrame([(k, "https://a.test/", page) for k in range(3)], "page_id int, url string, html string")
    want = "l" * 40 + "\n\n" + "t" * 60
    assert [row["text"] for row in html.extract(rows).collect()] == [want] * 3
    assert html.main_text(page, None) == want


STORY = "<h1>The mill</h1><p>The old mill by the river turns again after a long and quiet winter.</p>"
REMARK = "<p>What a fine long remark about this mill, longer than the story itself, as remarks sometimes are here.</p>"


@pytest.mark.parametrize(
    "page",
    [  # comments made up for the test
        f"<body><article>{STORY}</article><section class='comments'><h2>2 comments</h2><article>{REMARK}</article><article>{REMARK}</article></section>",
        f"<body><article>{STORY}<ol class='comment-list'><li><article>{REMARK}</article></li></ol></article>",
        f"<body><main><article class='comments-open'>{STORY}</article><article class='comment' id='comment-7'>{REMARK}</article></main>",
        f"<body><main>{STORY}<div id='comments'><article>{REMARK}</article></div></main>",
        f"<body><div class='has-comments right-sidebar'><article>{STORY}</article><div id='disqus'><article>{REMARK}</article></div></div>",
    ],
)
def test_comments_marked_up_as_articles_go(page):
    assert html.main_text(page, None) == "The mill\n\nThe old mill by the river turns again after a long and quiet winter."


def test_page_columns_of_any_name(spark):
    pages = spark.createDataFrame(
        [("http://a.net/1", f"<article>{STORY}</article>", 5, "x", "y")], "url string, html string, _path long, path string, host string"
    )
    (found,) = html.extract(pages).collect()
    assert found[:5] == pages.first()[:5] and found["text"].startswith("The mill\n\n")


def test_conversations_are_read_back(spark):
    """Made-up turns with control strings, missing values, ties and repeats."""
    turns = [
        (1, 0, "a\\|<|says|>", "x<|end|>\\"), (1, 1, "assistant", "<\\|é😀<|next|>"), (1, 2, "assistant", ""),
        (1, 3, "assistant", "\\\\<|"), (1, 4, None, None), (2, None, "user", "b"), (2, 0, "user", "a"), (2, 0, "user", "a"),
        (None, 0, "assistant", "alone"),
    ]
    rows = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    back = chat.format_conversations(rows).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_learnt(F.col("formatted"), F.col("loss_spans")).alias("learnt"), "formatted",
    )
    got = {row["conv_id"]: row for row in back.collect()}
    assert [tuple(x) for x in got[1]["turns"]] == [(role or "", text or "") for _, _, role, text in turns[:5]]
    assert got[1]["learnt"] == "<\\|é😀<|next|>\\\\<|"
    assert [tuple(x) for x in got[2]["turns"]] == [("user", "b"), ("user", "a"), ("user", "a")]
    assert got[2]["formatted"].count(chat.SPEAKER) == 1 and got[2]["learnt"] == "" and got[None]["learnt"] == "alone"
    assert chat.format_conversations(rows.limit(0)).count() == 0


def test_quality_reads_the_end_of_unspaced_text(spark, frame):
    """Two texts of one long word each differ only far behind its start."""
    chance = random.Random(9)
    good = lambda: "。".join("".join(chance.choices("山川日月水火木金土", k=9)) for _ in range(30))
    texts = [good() + ("#|#|=<>" * 40 if k % 2 else good()) for k in range(200)]
    rows = frame(texts)
    model = quality.fit(rows, rows.select("doc_id", (F.col("doc_id") % 2).alias("label")))
    assert accuracy(rows.withColumn("s", model.score("text")).withColumn("label", F.col("doc_id") % 2), 1) == 1


def test_columns_named_like_labels(spark, frame):
    rows = frame([f"plain text {k}" for k in range(20)]).withColumn("toxic", F.lit("x")).withColumn("label", F.lit(3))
    labels = rows.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    assert rows.withColumn("s", toxicity.fit(rows, labels).score("text")).count() == 20
