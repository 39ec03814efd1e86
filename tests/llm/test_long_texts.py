"""Every text operator gets through a text of a million characters, of the kind
that is hardest for it, in seconds. All texts are made up."""

import time

import pytest

from meterline.llm import decontamination, main_text, near_copies, packing, pseudonyms, quality, repeated_lines, shared_passages, token_files, web_archive
from meterline.llm.tokens import tokenizer_file
from meterline.session import scratch_path

SIZE = 1_000_000
ITEM = "one of the questions that are asked in this made up benchmark of ours, with some more words"
HARD = {
    "host name": "x@a" + ".a" * (SIZE // 2), "mail names": "x@" * (SIZE // 2), "dotted host": "x@" + "a" * SIZE + ".", "digits": "1" * SIZE, "spaced digits": "1 " * (SIZE // 2),
    "dashed digits": "123-" * (SIZE // 4), "hex": "a" * SIZE, "one word": "é" * SIZE, "one letter words": "a " * (SIZE // 2), "empty lines": "\n" * SIZE,
    "pieces of an item": (ITEM[:30] + " ") * (SIZE // 31), "marks": "<|" * (SIZE // 2),
}
PAGES = {
    "open tags": "<a " * (SIZE // 3), "nested": "<div>" * 20_000 + "x" + "</span></section>" * 50_000, "quotes": "<p a='" * (SIZE // 6), "equal signs": "<p " + "=" * SIZE,
    "spaces": "<p a=" + " " * SIZE, "end tags": "<script>" + "</script " * (SIZE // 9), "comments": "<!--" * (SIZE // 4), "references": "&amp" * (SIZE // 4), "list": "<li>x" * (SIZE // 5),
}


@pytest.fixture(scope="module")
def docs(spark):
    frame = spark.createDataFrame(list(enumerate(HARD.values())), "doc_id long, text string").repartition(8)
    path = scratch_path(spark, "long-texts")
    frame.write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("job", [
    lambda docs: pseudonyms.pseudonymise(docs, "key"),
    lambda docs: near_copies.near_copy_groups(docs),
    lambda docs: decontamination.find_benchmark_items(docs, docs.sparkSession.createDataFrame([(1, ITEM)], "item_id long, text string")),
    lambda docs: quality.measure(docs),
    lambda docs: packing.pack_documents(docs, tokenizer_file(), end_id=0),
    lambda docs: shared_passages.remove_shared_passages(docs),
    lambda docs: repeated_lines.drop_repeated_lines(docs),
], ids=["pseudonyms", "near copies", "decontamination", "quality", "packing", "shared passages", "repeated lines"])
def test_hard_texts_take_seconds(docs, job):
    began = time.monotonic()
    job(docs).write.format("noop").mode("overwrite").save()
    assert time.monotonic() - began < 90


def test_hard_texts_in_token_files_and_archives(spark, docs):
    began = time.monotonic()
    folder = scratch_path(spark, "long-token-files")
    token_files.write_token_files(docs, folder, tokenizer_file(), end_id=2)
    assert token_files.read_token_files(spark, folder).count() == len(HARD)
    folder = scratch_path(spark, "long-archive")
    web_archive.write_archive(docs.selectExpr("doc_id AS page_id", "concat('https://a.example.com/', text) AS url", "text AS html"), folder)
    assert web_archive.read_archive(spark, folder).count() == len(HARD)
    assert time.monotonic() - began < 120


@pytest.mark.parametrize("page", PAGES.values(), ids=PAGES)
def test_hard_pages_take_seconds(page):
    trees = main_text.trained_trees()
    began = time.process_time()
    main_text.extract([page], trees)
    assert time.process_time() - began < 20


def test_addresses_of_odd_hosts(spark):
    # Made-up addresses.
    texts = ["a@b.com-x", "a@b.co.uk.5", "me@site...and then", "a@b..com", "x@y.org.", "(x@y.org)", "a@-b.com", "a@.com", "n@b.c"]
    found = [row.text for row in pseudonyms.pseudonymise(spark.createDataFrame([(text,) for text in texts], "text string"), "key").collect()]
    assert [text.count("@example.invalid") for text in found] == [1, 1, 0, 0, 1, 1, 1, 0, 0]
    assert found[0].endswith("-x") and found[1].endswith(".5") and found[4].endswith(".") and found[2] == texts[2]
