"""Web pages, vectors and the whole pipeline. All pages are made up."""

import hashlib
import random

import numpy as np
import pytest

from pyspark.sql import functions as F

import corpus_pipeline
from meterline.llm import main_text, neighbours, web_archive
from meterline.session import scratch_path

PAGE = (
    "<html><head><title>t</title><script>var x='</p>';</script></head><body><div class='menu'><ul><li><a href='/'>Home</a><li>"
    "<a href='/b'>News</a></ul></div><div class='post-content'><h1>A&amp;B title</h1><p>First   part,<br>with a &lt;tag&gt;, and more words "
    "to read here.<p>Second part of the text, which goes on.<div class='ad'>Buy this now</div></div><section class='comments'><p>I agree."
    "</p></section><footer>All rights</footer></body></html>"
)


def test_main_text_of_a_page(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "", ""), (None, "u", PAGE), (1, "u", PAGE), (4, "u", "<p")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = "A&B title\nFirst part, with a <tag>, and more words to read here.\nSecond part of the text, which goes on."
    assert [(row.page_id, row.text) for row in found] == [(1, text), (2, ""), (3, ""), (None, text), (1, text), (4, "")]
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("extra", [
    "<svg class='i'/>", "<SVG/>", '<svg aria-label="a > b" />', "<button-bar></button-bar>", "<title-block>", "<svg><path d='M0'/>no</svg>",
    "<svg data-a='/>'>no</svg>", "<button>no</button>", "<script src='a.js'/>no</script>",
])
def test_only_skipped_elements_lose_their_text(extra):
    nodes = main_text.Nodes()
    nodes.add_page(f"<p>before {extra}after</p><p>next</p>")
    assert [text for _, text in nodes.texts] == ["before after", "next"]


def test_main_text_of_unseen_layouts():
    chance, nodes = random.Random(99), main_text.Nodes()
    for _ in range(200):
        nodes.add_page(main_text.training_page(chance))
    chosen = main_text.choose(nodes, main_text.trained_trees().log_odds(main_text.features(nodes)))
    right = []
    for node, _ in nodes.texts:
        at = node
        while "data-part" not in nodes.attributes[at] and nodes.parent[at] >= 0:
            at = nodes.parent[at]
        right.append(chosen[node] == ('data-part="article"' in nodes.attributes[at]))
    assert np.mean(right) > 0.98


@pytest.mark.parametrize("page,text", [
    ("<p>one <b data-x=it's>two</b> three</p><p>it's four</p>", "one two three\nit's four"),
    ('<p title="x"">first words</p><p title=\'a>b\'>a < b</p>', "first words\na < b"),
    ("<div><span>One sentence in a plain page.</span></div>", "One sentence in a plain page."),
    ("<html><body><h1>Title here</h1><p>Only one short line.</p></body></html>", "Title here\nOnly one short line."),
    ("<body><div class='x12'><a href='/'>Home</a> <a href='/n'>News</a> <a href='/c'>Contact</a></div><div class='q7'><h2>A day out</h2>"
     "<p>We went to the sea, and it was cold.</p><p>Then we had soup, bread and a long talk about it.</p></div></body>",
     "A day out\nWe went to the sea, and it was cold.\nThen we had soup, bread and a long talk about it."),
])
def test_main_text_of_pages_in_other_styles(page, text):
    assert main_text.extract([page], main_text.trained_trees()) == [text]


def test_archive_round_trip(spark):
    big, other = "é" * 700, "x" * 1000
    rows = [
        (1, "https://www.a.example.com/x?q=1", big), (5, "http://a.example.com/x?q=1", big), (5, "http://a.example.com/x?q=1", big),
        (3, "https://b.example.org/", other), (4, None, "small"), (6, "not a url [", "small"), (7, "https://b.example.org/", None), (None, "https://c.example.net/z", big),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = scratch_path(spark, "test-archive")
    web_archive.write_archive(pages, folder)
    found = web_archive.read_archive(spark, folder).collect()
    kinds = sorted((row.page_id or 0, row.payload_bytes, row.record_type, row.refers_to) for row in found)
    assert kinds == [
        (0, 1400, "revisit", 5), (1, 1400, "revisit", 5), (3, 1000, "response", None), (4, 5, "response", None),
        (5, 1400, "response", None), (5, 1400, "revisit", 5), (6, 5, "response", None), (7, 0, "response", None),
    ]
    assert {row.payload_digest for row in found if row.payload_bytes == 1400} == {hashlib.sha1(big.encode()).hexdigest()}
    captures = web_archive.Archive(spark, folder).find("https://a.example.com/x?q=1")
    assert sorted(capture[0] for capture in captures) == [1, 5, 5]
    assert [c[6] for c in web_archive.Archive(spark, folder).find("https://b.example.org/") if c[0] == 3] == [other.encode()]
    empty = scratch_path(spark, "test-archive")
    web_archive.write_archive(pages.limit(0), empty)
    assert web_archive.read_archive(spark, empty).count() == 0


def test_archive_finds_odd_urls_one_by_one(spark):
    urls = [
        "https://a.example.com/x?y[]=1", "https://a.example.com/x?y[]=2", "https://b.example.com/[z]", "https://[bad/\t1", "https://[bad/\n2",
        "https://a.example.com/\x01", "https://a.example.com/\u200b", "https://[::1]/", "not a url [", None,
    ]
    pages = spark.createDataFrame([(i, url, "small") for i, url in enumerate(urls)], "page_id long, url string, html string")
    folder = scratch_path(spark, "test-archive")
    web_archive.write_archive(pages, folder)
    archive = web_archive.Archive(spark, folder)
    assert [[capture[0] for capture in archive.find(url)] for url in urls] == [[i] for i in range(len(urls))]
    assert web_archive.read_archive(spark, folder).count() == len(urls)


def test_nearest_vectors_recall(spark, data_root):
    tables = f"{data_root}/sf0.1"
    vectors = {row.vec_id: np.array(row.embedding, float) for row in spark.read.parquet(f"{tables}/embeddings.parquet").collect()}
    ids = np.array(sorted(vectors))
    units = np.stack([vectors[i] / np.linalg.norm(vectors[i]) for i in ids])
    found = neighbours.run_neighbours(spark, tables).collect()
    hits = 0
    for at in np.flatnonzero(ids % 50 == 0):
        cosines = units @ units[at]
        cosines[at] = -2
        best = set(ids[np.argsort(-cosines)[:5]].tolist())
        own = [row for row in found if row.query_id == ids[at]]
        assert sorted(row.rank for row in own) == [1, 2, 3, 4, 5]
        assert all(abs(row.score - units[at] @ units[np.searchsorted(ids, row.vec_id)]) < 1e-12 for row in own)
        hits += len(best & {row.vec_id for row in own})
    assert hits >= 0.9 * len(found)


@pytest.mark.parametrize("count", [200, 1500])
def test_every_vector_can_be_found(spark, count):
    rows = np.random.default_rng(2).normal(size=(count, 8)).tolist()
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    assert neighbours.nearest(frame, neighbours.F.col("vec_id") == 0, wanted=count).count() == count - 1


def test_a_share_of_the_lists_finds_most_neighbours(spark, monkeypatch):
    """Recall stays where it is wanted while a larger table compares a smaller
    share of its vectors; a third of them are copies of one vector."""
    chance, shares = np.random.default_rng(5), []
    places = chance.normal(size=(40, 24))
    compared = []
    probes = neighbours._probes
    monkeypatch.setattr(neighbours, "_probes", lambda placed, ids, units, centres, wanted: compared.append((probes(placed, ids, units, centres, wanted), len(centres))) or compared[-1][0])
    for count in (1500, 15_000):
        rows = places[chance.integers(0, 40, count)] + chance.normal(0, 0.6, (count, 24))
        rows[chance.random(count) < 0.33] = rows[0]
        units = rows / np.linalg.norm(rows, axis=1)[:, None]
        frame = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>").repartition(4)
        found = {}
        for row in neighbours.nearest(frame, F.col("vec_id") % 50 == 7).collect():
            found.setdefault(row.query_id, []).append((row.rank, row.vec_id))
        hits = 0
        for at in range(7, count, 50):
            near = np.round(units @ units[at], 12)
            near[at] = -2
            hits += len(set(np.lexsort((np.arange(count), -near))[:5].tolist()) & {vec_id for _, vec_id in found[at]})
            assert sorted(rank for rank, _ in found[at]) == [1, 2, 3, 4, 5]
        assert hits >= 0.9 * 5 * len(range(7, count, 50))
        shares.append(compared[-1][0] / compared[-1][1])
    assert shares[1] < shares[0] < 0.5


def test_nearest_of_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (3, [1.0, 1.0]), (2, [2.0, 2.0]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]), (7, [None, 1.0]), (8, [1.0]), (None, [1.0, 0.0]), (2, [2.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, neighbours.F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(row.rank, row.vec_id) for row in found] == [(1, 2), (2, 3)]
    assert found[0].score == found[1].score == pytest.approx(0.5**0.5)
    assert neighbours.nearest(frame.limit(0), neighbours.F.col("vec_id") == 0).count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns, name
        path = scratch_path(spark, "test-stage")
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
    assert 0.6 * before < docs.count() < before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == docs.count()
