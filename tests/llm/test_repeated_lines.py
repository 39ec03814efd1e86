"""Shared lines against a plain count. All texts are made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from meterline.llm import repeated_lines

SCHEMA = "doc_id long, text string, n_lines string, chunk int"  # two columns clash


def _plain(rows, least_length, least_documents):
    """Each row without the shared lines, from the definition."""
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line))

    holders = defaultdict(list)
    for doc_id, text in rows:
        for line in {key(line) for line in (text or "").split("\n")}:
            holders[line].append(doc_id)
    found = Counter()
    for doc_id, text in rows:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            own = holders[key(line)]
            known = [i for i in own if i is not None]
            if len(key(line)) < least_length or len(own) < least_documents or not known or max(known) == doc_id:
                kept.append(line)
        found[doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    return found


def _documents():
    chance = random.Random(3)
    lines = ["".join(chance.choices("aB é\t.漢😀", k=chance.randint(0, 14))) for _ in range(60)] + ["shared LINE of éàü", "\x0b SHARED line of éàü \r", "\x1c shared line of éàü"]
    rows = [(i, "\n".join(chance.choices(lines, k=chance.randint(1, 12)))) for i in range(80)]
    rows += [(None, "no id holds this line"), (None, "no id holds this line"), (None, "no id holds this line"), (None, lines[-3]), (90, None), (91, ""), (92, "\n\n"), (79, rows[79][1]), (79, rows[79][1])]
    return rows + [(93, "one line\n" * 50_000), (94, "x" * 1_000_000), (95, "one line\n" * 3), (98, "ONE LINE"), (96, "x" * 1_000_000), (97, "X" * 1_000_000)]


def test_lines_match_a_plain_count(spark):
    rows = _documents()
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(3)
    found = Counter(map(tuple, repeated_lines.drop_repeated_lines(docs, least_length=8, least_documents=3).collect()))
    assert found == _plain(rows, 8, 3)
    assert sum(n_dropped * count for (_, _, n_dropped, _), count in found.items()) > 50_000
    assert repeated_lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_every_repeat_is_suspected_and_few_others():
    chance = np.random.default_rng(5)
    groups = [np.unique(chance.integers(0, 1 << 64, 3000, dtype=np.uint64)) for _ in range(10)]
    groups[7] = np.union1d(groups[7], groups[2][:500])
    repeated = [np.arange(len(hashes)) < 20 for hashes in groups]
    found = repeated_lines.seen_twice(groups, repeated)
    assert all(own[several].all() for own, several in zip(found, repeated, strict=True))
    assert np.isin(groups[2][:500], groups[2][found[2]]).all() and np.isin(groups[2][:500], groups[7][found[7]]).all()
    assert sum(map(np.sum, found)) < 1000 + 200 + 0.05 * sum(map(len, groups))


def test_lines_of_the_odd_table(spark, data_root):
    rows = [tuple(row) for row in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect()]
    found = repeated_lines.drop_repeated_lines(spark.read.parquet(f"{data_root}/odd/documents.parquet"))
    assert Counter(map(tuple, found.collect())) == _plain(rows, 40, 5)
