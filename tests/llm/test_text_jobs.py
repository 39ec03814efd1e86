"""Operators on documents, against brute force on small rows.

All texts, addresses and numbers are made up for these tests.
"""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import near_copies, packing, pseudonyms, quality, shared_passages, token_files
from meterline.llm.decontamination import ItemFinder, drop_contaminated, find_benchmark_items, least_distance
from meterline.llm.elias_fano import SortedNumbers
from meterline.llm.tokens import IdEncoder, encoder, tokenizer_file
from meterline.session import scratch_path

SCHEMA = "doc_id long, text string, fingerprint string, start int"  # two columns clash with results


def _passage(seed, words):
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdeé", k=chance.randint(1, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    shared = _passage(0, 70)
    long = _passage(1, 6000)
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one"), (5, "one"), (None, shared), (None, None),
        (6, shared + " " + _passage(2, 30)), (7, _passage(3, 20) + "\n" + shared), (8, long), (9, long),
        (10, long.replace("a", "A", 1)), (12, "a b " * 200), (14, "one <|endoftext|> two<|endoftext|>"), (11, _passage(4, 55)), (13, _passage(4, 55)),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_file())


def _ids(tokenizer, text, end):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


def test_encoder_agrees_with_the_tokenizer(tokenizer):
    chance = random.Random(5)
    letters = [*"ab's1 \n\t.é²½\x1c\x85 _<|٣漢😀́\r\x00", "'re", "  ", " the", "<|endoftext|>"]
    texts = ["".join(chance.choices(letters, k=chance.randint(0, 14))) for _ in range(5000)]
    expected = [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert list(encoder(tokenizer_file()).encode(texts)) == expected
    assert list(encoder(tokenizer_file()).encode(["a<|endoftext|>b"])) == [np.array([64, 50256, 65], "<u4").tobytes()]


def test_new_words_of_letters_are_not_searched_for_parts(tokenizer, monkeypatch):
    words, searched = IdEncoder(tokenizer_file()), []
    search = words._encode
    monkeypatch.setattr(words, "_encode", lambda text: searched.append(text) or search(text))
    text = "First come plain words, then it's odd été 7b"
    assert next(words.encode([text])) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert searched == ["First", " words,", " it's", " été", " 7b"]


def test_encoder_finds_added_tokens_of_every_kind():
    from tokenizers import AddedToken, Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_file())
    tokenizer.add_special_tokens([AddedToken("<m>", lstrip=True), AddedToken("<m>>", rstrip=True), AddedToken("ab", single_word=True)])
    chance = random.Random(6)
    texts = ["".join(chance.choices(["<m>", "<m>>", "ab", "<|endoftext|>", *" \n\x85\x1ca.é"], k=chance.randint(0, 9))) for _ in range(5000)]
    expected = [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert list(encoder(tokenizer.to_str()).encode(texts)) == expected


@pytest.mark.parametrize("numbers", [[], [0], [7, 7, 7], [0, 1, 2, 1 << 40], sorted(random.Random(1).choices(range(99999), k=3000))])
def test_sorted_numbers_round_trip(numbers):
    stored, _ = SortedNumbers.from_bytes(SortedNumbers.encode(np.array(numbers, np.int64)).to_bytes())
    assert stored.decode().tolist() == numbers
    assert [stored.select(i) for i in range(len(numbers))] == numbers
    assert all(stored.part(i, j).tolist() == numbers[i:j] for i in range(0, len(numbers) + 1, 97) for j in range(i, len(numbers) + 1, 101))


def test_token_files_round_trip(spark, docs, rows, nothing, tokenizer):
    folder = scratch_path(spark, "test-token-files")
    token_files.write_token_files(docs, folder, tokenizer_file(), end_id=2)
    found = token_files.read_token_files(spark, folder).orderBy("start").collect()
    ordered = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] is not None, row[1] or ""))
    assert [(row.doc_id, bytes(row.ids)) for row in found] == [(i, _ids(tokenizer, text, 2)) for i, text in ordered]
    assert [row.start for row in found] == np.cumsum([0, *(row.n_tokens for row in found[:-1])]).tolist()
    empty = scratch_path(spark, "test-token-files")
    token_files.write_token_files(nothing, empty, tokenizer_file(), end_id=2)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_packing_places_every_id_once(docs, rows, nothing, tokenizer):
    pieces = packing.pack_documents(docs, tokenizer_file(), end_id=0, window=64, open_windows=4).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        texts[piece.doc_id].append(piece)
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)]).tolist()
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0  # nothing to pad
    for doc_id, text in rows:
        if sum(other == doc_id for other, _ in rows) == 1:
            own = sorted(texts[doc_id], key=lambda piece: piece.start)
            assert b"".join(bytes(piece.ids) for piece in own) == _ids(tokenizer, text, 0)
    assert sum(piece.length for piece in pieces) == sum(len(_ids(tokenizer, text, 0)) // 4 for _, text in rows)
    assert packing.pack_documents(nothing, tokenizer_file(), end_id=0).count() == 0


def test_trie_join_finds_all_close_pairs():
    chance = np.random.default_rng(3)
    near = chance.integers(0, 1 << 63, 20, dtype=np.uint64)[chance.integers(0, 20, 600)]
    keys = np.unique(near ^ (np.uint64(1) << chance.integers(0, 64, 600, dtype=np.uint64)))
    a, b = near_copies.trie_pairs(keys, np.array([0]), 2)
    close = np.bitwise_count(keys[:, None] ^ keys) <= 2
    assert sorted(map(sorted, zip(a.tolist(), b.tolist(), strict=True))) == [list(map(int, p)) for p in zip(*np.nonzero(np.triu(close, 1)), strict=True)]


@pytest.mark.parametrize("limit", [near_copies.GROUP_LIMIT, 3])  # the second splits nearly all groups
def test_close_fingerprints_form_groups(spark, limit):
    chance = random.Random(2)
    prints = {0}
    for _ in range(12):
        own = chance.getrandbits(64)
        for _ in range(chance.randint(1, 25)):
            prints.add(own)
            own ^= 1 << chance.randrange(64) | 1 << chance.randrange(64)
    prints = sorted(prints)
    root = {value: value for value in prints}

    def find(value):
        while root[value] != value:
            value = root[value]
        return value

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 2:
                root[find(a)] = find(b)
    signed = {value: value - (1 << 64) if value >> 63 else value for value in prints}
    frame = spark.createDataFrame([(value,) for value in signed.values()], "fingerprint long")
    near_copies.work_root(spark)
    found = dict(near_copies.connected_components(near_copies.close_links(frame, 2, limit)).collect())
    groups = defaultdict(set)
    for value in prints:
        groups[find(value)].add(signed[value])
    expected = {member: min(group) for group in groups.values() for member in group if member != min(group)}
    assert found == expected


def test_near_copy_groups_and_first_copies(docs, rows, nothing):
    found = near_copies.near_copy_groups(docs).collect()
    assert len(found) == len(rows)
    group = {row.doc_id: row.component_id for row in found}
    assert group[1] == group[2] == group[3] == 1 and group[5] == 4 and group[9] == group[10] == 8 and group[13] == 11
    assert {row.fingerprint for row in found if row.doc_id in (1, 2, 3)} == {"0" * 16}
    kept = near_copies.keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert {1, 4, 8, 11} <= {row.doc_id for row in kept.collect()} and not {2, 5, 9, 10, 13} & {row.doc_id for row in kept.collect()}
    assert near_copies.near_copy_groups(nothing).count() == near_copies.keep_first_copies(nothing).count() == 0


def test_shared_passages_match_brute_force(docs, rows, nothing):
    def words(text):
        return re.findall(r"[^\x20\x09-\x0D]+", text or "")

    first = {}
    for doc_id, text in rows:
        own = words(text)
        for at in range(len(own) - 49) if doc_id is not None else ():
            window = tuple(own[at : at + 50])
            first[window] = min(first.get(window, doc_id), doc_id)
    expected = Counter()
    for doc_id, text in rows:
        own = words(text)
        gone = set()
        for at in range(len(own) - 49) if doc_id is not None else ():
            if first[tuple(own[at : at + 50])] < doc_id:
                gone.update(range(at, at + 50))
        expected[doc_id, len(own), len(gone), " ".join(word for at, word in enumerate(own) if at not in gone)] += 1
    assert Counter(map(tuple, shared_passages.remove_shared_passages(docs).collect())) == expected
    assert sum(key[2] for key in expected) > 12000
    assert shared_passages.remove_shared_passages(nothing).count() == 0


def test_more_text_makes_more_partitions_and_the_same_result(docs, rows, monkeypatch):
    expected = Counter(map(tuple, shared_passages.remove_shared_passages(docs).collect()))
    monkeypatch.setattr(shared_passages, "TEXT_PER_PARTITION", sum(len((text or "").encode()) for _, text in rows) // 20)
    found = shared_passages.remove_shared_passages(docs)
    assert found.rdd.getNumPartitions() in (20, 21)
    assert Counter(map(tuple, found.collect())) == expected


def test_a_chunk_asks_once_for_a_window_of_many_documents():
    text = _passage(8, 60)
    table = shared_passages.pa.table({"doc_id": [9, 4, 7, 4, None] * 50, "text": [text] * 250})
    chunk = shared_passages.Chunk(table, 50)
    at, which, hashes, least = chunk.first_windows(chunk.blocks()[0])
    assert len(at) == len(which) == 200 * 11 and len(hashes) == len(set(hashes.tolist())) == 11
    assert set(least.tolist()) == {4} and (hashes[which] == chunk.windows(chunk.blocks()[0])[1]).all()


def test_least_distance_matches_the_plain_algorithm():
    chance = random.Random(4)
    for _ in range(200):
        pattern, text = ("".join(chance.choices("ab", k=chance.randint(1, 12))) for _ in range(2))
        row = [0] * (len(text) + 1)
        for i, letter in enumerate(pattern, 1):
            last, row = row, [i]
            for j, other in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (letter != other)))
        assert least_distance(pattern, text)[0] == min(row)


def test_fingerprints_match_a_plain_simhash(rows):
    from xxhash import xxh64

    for _, text in [*rows, (0, "Ab\x1cc d\x85e É"), (0, "a b c a b c a b c")]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))
        assert near_copies.fingerprint(text, 3) == expected


def test_items_are_found_as_a_plain_search_finds_them():
    chance = random.Random(9)
    for _ in range(150):
        item = " ".join("".join(chance.choices("abc", k=chance.randint(1, 4))) for _ in range(chance.randint(1, 12)))
        text = " ".join("".join(chance.choices("abc", k=chance.randint(1, 4))) for _ in range(chance.randint(0, 15)))
        near = list(item)
        for _ in range(chance.randint(0, 3)):
            near[chance.randrange(len(near))] = chance.choice(["", "a", "bb"])
        text += chance.choice(["", " ", "a"]) + "".join(near) + chance.choice(["", " b", "b"])
        text = " ".join(text.split())
        pattern, row = f" {item} ", [0] * (len(text) + 3)
        for i, letter in enumerate(pattern, 1):
            last, row = row, [i]
            for j, other in enumerate(f" {text} ", 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (letter != other)))
        budget = int(0.1 * len(item))
        found = ItemFinder(((1, item),), 0.1).find(text)
        assert [match[:2] for match in found] == ([(1, min(row))] if min(row) <= budget else []), (item, text)


def test_items_are_not_found_inside_words(spark):
    docs = spark.createDataFrame([(1, "He will start in 1945."), (2, "Modern ART, then.")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "art")], "item_id long, text string")
    assert [row.doc_id for row in drop_contaminated(docs, benchmark).collect()] == [1]


def test_benchmark_items_are_found_with_few_edits(spark, docs, nothing):
    item, other = _passage(21, 40), _passage(22, 40)
    edited = item[:50] + "zz" + item[51:]
    texts = [(1, f"{_passage(5, 90)} {item.upper()}!"), (2, edited), (3, _passage(6, 300)), (4, None), (5, ""), (6, item[: len(item) // 2])]
    leaks = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, other), (3, None), (4, "")], "item_id long, text string")
    found = find_benchmark_items(leaks, benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(1, 1), (2, 1)} and len(found) == 2
    assert {row.doc_id: row.distance > 0 for row in found} == {1: False, 2: True}
    assert sorted(row.doc_id for row in drop_contaminated(leaks, benchmark).collect()) == [3, 4, 5, 6]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert find_benchmark_items(nothing, benchmark).count() == 0


def test_pseudonyms_keep_format_and_links(spark, nothing):
    # Made-up personal data.
    texts = [
        "call +1 (017) 555-7713 now", "017 555 7713", "4111 1111 1111 1111", "4111111111111112", "a.b@mail.example.com, A.B@MAIL.example.com",
        "10.0.0.300 10.0.0.3", "1999-12-31 31/12/1999 2020-02-30", 'token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"', None, "", "version 3.2",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = dict(pseudonyms.pseudonymise(frame, "key").collect())
    assert new == dict(pseudonyms.pseudonymise(frame, "key").collect()) != dict(pseudonyms.pseudonymise(frame, "other").collect())
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} now", new[0]) and re.sub(r"\D", "", new[0])[1:] == re.sub(r"\D", "", new[1])
    digits = [int(digit) for digit in new[2] if digit != " "]
    assert new[2] != texts[2] and sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))) % 10 == 0
    assert new[3] == texts[3] and len(set(new[4].split(", "))) == 1
    assert new[5].startswith("10.0.0.300 ") and "10.0.0.3" not in new[5].split()
    first, second, invalid = new[6].split()
    assert first != "1999-12-31" and second == "/".join(reversed(first.split("-"))) and invalid == "2020-02-30"
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', new[7]) and new[7] != texts[7]
    assert [new[i] for i in (8, 9, 10)] == [None, "", "version 3.2"]
    every = spark.range(1000).select(pseudonyms.permuted_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "key", "test"))
    assert every.distinct().count() == 1000
    assert pseudonyms.pseudonymise(nothing, "key").count() == 0


def test_pseudonyms_never_merge_values(spark):
    # Made-up numbers: the days of three years in both written orders, and social security numbers.
    days = [f"{d:02}/{m:02}/{y}" for y in (1999, 2000, 2001) for m in range(1, 13) for d in range(1, 29)] + [f"{m:02}/{d:02}/{y}" for y in (1999, 2000, 2001) for m in range(1, 13) for d in range(13, 29)]
    numbers = [f"{area:03}-{group:02}-{serial:04}" for area in (1, 665, 667, 899) for group in (1, 99) for serial in (1, 5000, 9999)]
    found = [row.text for row in pseudonyms.pseudonymise(spark.createDataFrame([(text,) for text in days + numbers], "text string").coalesce(1), "key").collect()]
    assert len(set(found)) == len(days) + len(numbers)
    assert not any(re.search("^(000|666|9)|-00-|-0000$", number) for number in found[len(days) :]) and not set(numbers) & set(found)


def test_scores_compare_two_normal_densities():
    chance = np.random.default_rng(1)
    means, spreads = chance.normal(size=(2, 9)), [np.cov(chance.normal(size=(9, 40))) for _ in range(2)]
    factors = np.array([np.linalg.inv(np.linalg.cholesky(spread)) for spread in spreads])
    constants = np.array([np.log(weight) - np.linalg.slogdet(spread)[1] / 2 for weight, spread in zip((3, 5), spreads, strict=True)])
    rows = chance.normal(size=(20, 9))
    density = [np.log(w) - np.linalg.slogdet(s)[1] / 2 - np.einsum("ij,jk,ik->i", rows - m, np.linalg.inv(s), rows - m) / 2 for w, m, s in zip((3, 5), means, spreads, strict=True)]
    assert quality.QualityModel(means, factors, constants).scores(rows) == pytest.approx(1 / (1 + np.exp((density[0] - density[1]) / 9)))


def test_good_documents_by_other_columns(spark, data_root, tmp_path):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    kept = {row.doc_id for row in quality.keep_good_documents(docs, labels).collect()}
    other = docs.select("doc_id", F.col("text").alias("body"), F.lit("x").alias("text"), F.lit(0).alias("score"))
    found = quality.keep_good_documents(other, labels, text_column="body")
    assert found.columns == other.columns and {row.doc_id for row in found.collect()} == kept and 0 < len(kept) < docs.count()
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert quality.run_quality(spark, str(tmp_path)).count() == quality.keep_good_documents(docs.limit(0), labels).count() == 0


def test_quality_predicts_held_out_labels(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scored = quality.run_quality(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held_out = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert held_out > 0.98


def test_quality_of_odd_rows(spark, docs, nothing, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    measured = quality.measure(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))
    model = quality.fit_quality(measured, labels)
    scores = [row.score for row in quality.score_measured(quality.measure(docs), model).collect()]
    assert len(scores) == docs.count() and all(0 <= score <= 1 for score in scores)
    assert quality.score_measured(quality.measure(nothing), model).count() == 0
    with pytest.raises(ValueError):
        quality.fit_quality(measured, labels.where("quality = 1"))


def test_crc_of_ids_is_unsigned(spark):
    assert spark.range(1).select(F.crc32(F.lit(b"\x01\0\0\0"))).first()[0] == zlib.crc32(b"\x01\0\0\0")
