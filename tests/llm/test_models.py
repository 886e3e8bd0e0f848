"""Learnt and numeric operators, on rows made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from creatorlake.llm.main_text import article_text, default_tree, extract_main_text
from creatorlake.llm.nearest import nearest_neighbours, usable
from creatorlake.llm.quality import keep_good, score_quality, train_quality
from creatorlake.llm.sharding import shard_documents
from creatorlake.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import documents, odd_texts, words


def vectors(spark, n=1500, seed=0):
    rng = np.random.default_rng(seed)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(n, 8)))]
    rows += [(n + k, rows[50][1]) for k in range(9)] + [rows[3]] * 8
    rows += [(9001, None), (9002, [0.0] * 8), (9003, [float("nan")] * 8), (9004, [None] * 8), (None, rows[0][1])]
    return usable(spark.createDataFrame(rows, "id long, vector array<double>").repartition(3), "id", "vector")


def nearest(table):
    rows = {r.id: np.array(r.vector) for r in table.collect()}
    ids, units = np.array(list(rows)), np.array([v / np.linalg.norm(v) for v in rows.values()])
    want = {}
    for q in ids[ids % 50 == 0]:
        score = np.round(units @ units[list(ids).index(q)], 12)
        want[int(q)] = [int(i) for i in ids[np.lexsort((ids, -score))] if i != q][:5]
    return want


@pytest.mark.parametrize("relax,least", [(1.0, 1.0), (1.3, 0.9)])
def test_nearest_against_all_pairs(spark, relax, least):
    table = vectors(spark)
    found = {}
    for r in nearest_neighbours(table, table.where("id % 50 = 0"), relax=relax, shard_rows=300, block_rows=20).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.id)
    want = nearest(table)
    recall = np.mean([len(set(found[q]) & set(w)) / 5 for q, w in want.items()])
    assert recall >= least and (relax > 1 or found == want)


def test_nearest_of_the_same_length(spark):
    rows = [(i, [float(i % 7 + 1), float(i % 5)] + [1.0] * (i % 2)) for i in range(60)]
    table = usable(spark.createDataFrame(rows, "id long, vector array<double>"), "id", "vector")
    found = nearest_neighbours(table, table.where("id < 2 or id = 50"), k=40).collect()
    assert len(found) == 3 * 29 and all(r.query_id % 2 == r.id % 2 and r.query_id != r.id for r in found)
    assert nearest_neighbours(table.where("false"), table.where("false")).collect() == []


def test_shards_are_even_and_keep_copies_together(spark):
    texts = odd_texts() + ["many"] * 300 + [f"pair {k // 2}" for k in range(400)]
    docs = documents(spark, texts)
    rows = shard_documents(docs, shards=7).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 16
    assert sorted(r.doc_id for r in rows) == list(range(len(texts))) and sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    pairs = {}
    for r in rows:
        pairs.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert sum(len(s) > 1 for t, s in pairs.items() if (t or "").startswith("pair")) <= 20
    assert shard_documents(docs.where("false")).collect() == []


def test_main_text_of_pages(spark):
    page = """<title>T</title><nav><a href=x>Home</a></nav><header>Site</header><article><h1>A &amp; b</h1>
    <p>One <b>two</b>\n three<p>Four</p><div class="share-buttons">Share</div></article><script>"</p>"</script>
    <div id="comments"><p>I liked this a lot, thank you for it.</p></div><footer>&copy; me</footer>"""
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (1, "u", page)], "page_id long, url string, html string")
    text = "A & b\nOne two three\nFour"
    assert sorted((r.page_id, r.text, r.n_chars) for r in extract_main_text(rows).collect()) == [(1, text, len(text))] * 2 + [(2, "", 0), (3, "", 0)]


@pytest.mark.parametrize("page", [
    '<div class="site no-sidebar"><article>{}</article></div>',
    '<div class="left-sidebar"><nav>Home</nav><main>{}</main></div>',
    '<div class="site no-sidebar"><div class="content">{}</div></div>',
    '<article>{}</article><section class="comments"><article><p>I liked this a lot, thank you.</p></article></section>',
    '<article>{}<section id="comments"><p>I liked this a lot, thank you.</p></section></article>',
])
def test_names_of_elements_do_not_hide_the_article(page):
    inner = """<p>One two three four five six seven eight nine ten.</p><section id="related-work"><h2 id="social-impact">Impact</h2>
    <p>Others have written about this at some length before.</p></section>"""
    text = "One two three four five six seven eight nine ten.\nImpact\nOthers have written about this at some length before."
    assert article_text(page.format(inner), default_tree()) == text


@pytest.mark.parametrize("inner,text", [
    ("<p data-x='%s'>One <a title=\"a > b\">two</a></p>" % ("<b>bold</b> " * 100), "One two"),
    ("<h2>Sources</h2><p>%s</p><p><a href=x>Read on here</a></p>" % " ".join("abcdefghijklmn"), "Sources\na b c d e f g h i j k l m n\nRead on here"),
    ("<p>As said by these three:</p><ul><li><a href=a>One</a><li><a href=b>Two</a><li><a href=c>Three</a></ul>", "As said by these three:\nOne\nTwo\nThree"),
    ("<p class=x title=\"never closed>One</p><p>Two</p>", "One\nTwo"),
])
def test_articles_are_kept_whole(inner, text):
    assert article_text(f"<nav>Home</nav><article>{inner}</article><!-- cut", default_tree()) == text


def labelled(spark, bad):
    """600 documents, of which every fourth has ``bad`` done to its text."""
    rng = random.Random(4)
    texts = [words(rng, rng.randrange(20, 200)) for _ in range(600)]
    texts = [bad(t, rng) if k % 4 == 0 else t for k, t in enumerate(texts)]
    labels = spark.createDataFrame(
        [(k, int(k % 4 == 0)) for k in range(400)] + [(None, 1), (3, None), (5, 0)], "doc_id long, label int"
    )
    return documents(spark, texts + [None, ""]), labels


def test_toxicity_of_unseen_documents(spark):
    def insult(text, rng):
        return " ".join(w if rng.random() < 0.9 else rng.choice(["blargh", "snorkle"]) for w in text.split())

    docs, labels = labelled(spark, insult)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, train_toxicity(docs, labels.withColumnRenamed("label", "toxic"))).collect()}
    right = [(scores[k] >= 0.3) == (k % 4 == 0) for k in range(400, 600)]
    assert np.mean(right) > 0.95 and len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    plain = train_toxicity(docs, labels.withColumnRenamed("label", "toxic").where("false"))
    assert {r.score for r in score_toxicity(docs, plain).collect()} == {0.5}


def test_toxicity_learns_from_very_long_texts(spark):
    rng = random.Random(8)
    texts = [words(rng, 100_000 if k < 6 else 50, 50_000) + (" blargh" * 9 if k % 3 == 0 else "") for k in range(300)]
    docs = documents(spark, texts + ["w1 w2 blargh blargh", "w1 w2 w3 w4"])
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(300)], "doc_id long, toxic int")
    toxic, clean = (r.score for r in score_toxicity(docs, train_toxicity(docs, labels)).where("doc_id >= 300").orderBy("doc_id").collect())
    assert toxic > 0.5 > clean


def test_quality_of_unseen_documents(spark):
    docs, labels = labelled(spark, lambda text, rng: text.upper().replace(" ", "!! "))
    labels = labels.select("doc_id", (1 - F.col("label")).alias("quality"))
    kept = keep_good(docs, labels)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and np.mean([(k in ids) == (k % 4 > 0) for k in range(400, 600)]) > 0.95
    model = train_quality(docs, labels.where("false"))
    assert score_quality(docs, model).where("quality_score BETWEEN 0 AND 1").count() == 602
    assert keep_good(docs.where("false"), labels).collect() == []
