"""Document operators against brute-force readings of small made-up tables."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from convfunnel.llm import line_frequency, mixing, packing, quality_rules, setsketch, sharding, token_files
from tests.llm.corpus import SCHEMA, components, documents, shingles, words


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {r[0]: shingles(r[1]) for r in rows}

    def alike(a, b):
        both = len(sets[a] & sets[b])
        return both and 100 * both >= 85 * len(sets[a] | sets[b])

    expected = components(list(sets), alike)
    found = {r.doc_id: r for r in setsketch.near_duplicates(docs).collect()}
    assert {d: r.component_id for d, r in found.items()} == expected
    assert {d: r.n_shingles for d, r in found.items()} == {d: len(s) for d, s in sets.items()}
    assert all(r.kept == (r.component_id == d) for d, r in found.items())
    assert len(set(expected.values())) < len(expected)


def test_near_duplicates_of_one_large_group(spark):
    # more distinct near copies than one task compares; each differs from the first in one word
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join([*base[:i], f"x{i}", *base[i + 1 :]]) for i in range(190)] + ["something else entirely, all of it"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = Counter(r.component_id for r in setsketch.near_duplicates(docs).collect())
    assert found == {0: 190, 190: 1}


def test_documents_that_only_share_bands_are_not_grouped(spark, monkeypatch):
    # made-up sketches: 60 unrelated sets that agree on the first band, and a copy of the first with few changes
    monkeypatch.setattr(setsketch, "BAND_BLOCK", 25)
    rng = np.random.default_rng(3)
    sets = [rng.integers(0, 1 << 63, 300, dtype=np.uint64) for _ in range(60)]
    sets.append(np.concatenate([sets[0][:290], sets[1][:10]]))
    registers = setsketch.sketch(np.concatenate(sets), np.arange(0, 300 * 61, 300)).copy()
    registers[:, : setsketch.ROWS] = 7
    rows = [(i, 300, bytearray(r.tobytes())) for i, r in enumerate(registers)]
    classes = spark.createDataFrame(rows, "node long, n_shingles long, registers binary")
    assert sorted(map(tuple, setsketch.candidate_groups(classes, 85).collect())) == [(0, 0), (60, 0)]


def test_rows_without_id_and_repeated_rows(spark):
    text = "the same few words in every row of it"
    docs = spark.createDataFrame([(None, text), (3, text), (3, text), (5, text)], "doc_id long, text string")
    found = Counter((r.doc_id, r.component_id, r.kept) for r in setsketch.near_duplicates(docs).collect())
    assert found == {(None, None, True): 1, (3, 3, True): 2, (5, 3, False): 1}


def test_quality_counts(docs, rows):
    found = {r.doc_id: r for r in quality_rules.quality_verdicts(docs).collect()}
    for row in rows:
        text, got = row[1] or "", found[row[0]]
        all_words = words(text)
        windows = Counter(tuple(all_words[i : i + 5]) for i in range(len(all_words) - 4))
        repeated = {i + k for i in range(len(all_words) - 4) if windows[tuple(all_words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if words(line)]
        expected = (
            len(all_words), sum(map(len, all_words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)
        )
        assert tuple(got[c] for c in quality_rules.COUNTS) == expected
        assert got.base_failed == (len(all_words) < 10 or 100 * len(repeated) > 20 * len(all_words))
        assert not (got.kept and got.base_failed)


def test_quality_cutoffs_reject_junk_and_keep_clean_text(spark):
    clean = [(i, f"plain words number {i} of a quiet text that nobody would object to reading twice", "en", "s") for i in range(300)]
    junk = [(1000 + i, " ".join(f"word{i}{k}###$$$" for k in range(30)), "en", "s") for i in range(20)]
    docs = spark.createDataFrame(clean + junk, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.quality_verdicts(docs).filter("kept").collect()}
    assert kept == set(range(300))


def test_site_boilerplate_goes_only_where_it_is_frequent(spark):
    rows = [(i, f"text {i}\nshare this page\n\nmore {i}", "a") for i in range(10)]
    rows += [(100 + i, f"other {i}" + ("\nshare this page" if i == 0 else ""), "b") for i in range(60)]
    rows += [(200 + i, "one page\ncopied often", "c") for i in range(20)] + [(300, None, "a"), (301, "share this page", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("site", F.lit(1))
    found = {r.doc_id: r for r in line_frequency.drop_site_boilerplate(docs).collect()}
    assert len(found) == len(rows)
    assert found[3].text == "text 3\n\nmore 3" and found[3].dropped_lines == 1 and found[3].site == 1
    unchanged = {r[0]: r[1] for r in rows if r[0] >= 100}
    assert {d: found[d].text for d in unchanged} == unchanged


def test_near_copies_of_a_page_keep_their_lines(spark):
    page = [f"line {i} of a page that was copied with small changes" for i in range(15)]
    copies = ["\n".join([*page[:i], f"changed line {i} of this copy", *page[i + 1 :], "share this"]) for i in range(12)]
    texts = copies + [f"a text of its own with number {i}\nshare this" for i in range(60)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in line_frequency.drop_site_boilerplate(docs).collect()}
    assert found == {i: t.removesuffix("\nshare this") for i, t in enumerate(texts)}


def test_mix_reaches_its_targets(docs, rows):
    found = mixing.mix_sources(docs).collect()
    size = {r[0]: len(words(r[1])) for r in rows}
    totals = defaultdict(int)
    for row in rows:
        totals[row[3]] += size[row[0]]
    # share the budget by weight again and again until no source is above its limit
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate([*sorted(filter(None, totals)), None])}
    target, left, free = dict.fromkeys(totals, 0.0), 1.5 * sum(totals.values()), set(totals)
    while left > 1e-6 and free:
        each = left / sum(weight[s] for s in free)
        for s in free:
            target[s] += each * weight[s]
        left = sum(max(0, target[s] - 2 * totals[s]) for s in free)
        free = {s for s in free if target[s] < 2 * totals[s]}
        target = {s: min(t, 2 * totals[s]) for s, t in target.items()}
    source, taken = {r[0]: r[3] for r in rows}, defaultdict(int)
    for r in found:
        assert r.size == size[r.doc_id] and 0 <= r.taken <= 2 * r.size
        assert r.source_size == totals[source[r.doc_id]] and r.target == pytest.approx(target[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in totals)
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix_sources(docs).collect()))


def test_packing_keeps_every_token(docs, rows):
    encode = Tokenizer.from_file(tokenizer("word_bpe_49k.json")).encode
    pieces = defaultdict(list)
    for r in packing.pack_by_powers_of_two(docs, tokenizer("word_bpe_49k.json"), longest=64).collect():
        assert r.length <= 64 and r.length & (r.length - 1) == 0 and r.offset == 0
        pieces[r.doc_id].append((r.start, r.length, r.ids, r.doc_tokens, r.sequence_id))
    for row in rows:
        ids = np.array([*encode(row[1] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert b"".join(p[2] for p in sorted(pieces[row[0]])) == ids.tobytes()
        assert all(4 * p[1] == len(p[2]) and p[3] == len(ids) for p in pieces[row[0]])
    sequences = [p[4] for found in pieces.values() for p in found]
    assert len(set(sequences)) == len(sequences)


def test_token_files_read_back(spark, docs, rows, tmp_path):
    path, file = f"{tmp_path}/tokens", tokenizer("byte_bpe_50k.json")
    token_files.write_token_files(docs, path, file)
    found = {r.doc_id: r for r in token_files.with_corpus_starts(token_files.read_token_files(spark, path)).collect()}
    encode, start = Tokenizer.from_file(file).encode, 0
    for row in sorted(rows):
        ids = np.array([*encode(row[1] or "", add_special_tokens=False).ids, 2], dtype="<u4").tobytes()
        assert (found[row[0]].start, zlib.crc32(found[row[0]].ids), found[row[0]].n_tokens) == (start, zlib.crc32(ids), len(ids) // 4)
        start += len(ids) // 4
    assert {r.doc_id for r in token_files.read_token_files(spark, path, [3, 5, 10**6]).collect()} == {3, 5}


def test_shards_are_even_and_keep_equal_texts_together(spark, rows):
    many = [(1000 + i, "one text that fills several shards") for i in range(150)]
    docs = spark.createDataFrame([r[:2] for r in rows] + many, "doc_id long, text string")
    found = sharding.shard_documents(docs, shards=7).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    counts = [len(s) for s in slots.values()]
    assert len(slots) == 7 and max(counts) - min(counts) <= 1 and sum(counts) == len(rows) + 150
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    text, shards = {r[0]: r[1] or "" for r in rows}, defaultdict(set)
    for r in found:
        if r.doc_id < 1000:
            shards[text[r.doc_id]].add(r.shard)
            assert r.size == len(text[r.doc_id].encode()) + 8 and r.text_crc32 == zlib.crc32(text[r.doc_id].encode())
    assert sum(len(s) > 1 for s in shards.values()) <= 2


def test_a_group_larger_than_a_shard_fills_few_shards(spark):
    texts = ["one text that fills several shards"] * 1000 + [f"text {i}" for i in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sharding.shard_documents(docs, shards=12).collect()
    assert set(Counter(r.shard for r in found).values()) == {250}
    assert len({(r.shard, r.slot) for r in found}) == 3000
    assert len({r.shard for r in found if r.doc_id < 1000}) <= 7


def test_empty_tables(none, tmp_path):
    assert setsketch.near_duplicates(none).count() == 0
    assert quality_rules.quality_verdicts(none).count() == 0
    assert line_frequency.drop_site_boilerplate(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert packing.pack_by_powers_of_two(none, tokenizer("word_bpe_49k.json")).count() == 0
    assert sharding.shard_documents(none).count() == 0
