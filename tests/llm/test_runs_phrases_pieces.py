"""Periodic runs, collocations and SentencePiece ids against plain Python and the library."""

import os
import random
import re
from collections import Counter

import pytest
import sentencepiece

from convfunnel.llm import collocations, pieces
from convfunnel.llm.periodic_runs import collapse_runs

SCHEMA = "doc_id long, text string, lang string, n string"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

#: Made-up rows that are unlike ordinary text.
ODD = [None, "", " ", "\n\t", "a", "▁", "a ▁ b", "\x00 x\x00", "é É İ ß", "中文字符 中文", "😀 😀 😀 😀 😀 😀", "a b", "</s> <0x41> <unk>", "x" * 5000, " " * 300]


def odd_table(spark):
    return spark.createDataFrame([(i, t, None, None) for i, t in enumerate(ODD)] + [(1, "", "en", "z"), (None, "b b", None, None)], SCHEMA)


def plain_runs(words):
    """Runs by trying every period; a shorter period that fits too makes a longer one no run."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            held = words[start : start + length]
            if end > start and length >= max(6, 4 * period) and all(held[q:] != held[:-q] for q in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_those_of_trying_every_period(spark):
    random.seed(4)
    texts = [t for t in ODD if t is not None]
    for _ in range(1500):
        words = random.choices("abcde"[: random.choice((1, 2, 3, 5))], k=random.randrange(40))
        unit = random.choices("abcx", k=random.randrange(1, 9))
        at = random.randrange(len(words) + 1)
        texts.append(random.choice((" ", "\n", " \t ")).join(words[:at] + (unit * 9)[: random.randrange(9 * len(unit))] + words[at:]))
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(rows) == len(texts) + 1 and rows[-1][1:] == (0, [], "")
    assert sum(len(r.runs) for r in rows.values()) > 500
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = plain_runs(words)
        dropped = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].text == " ".join(w for j, w in enumerate(words) if j not in dropped) and rows[i].n_words == len(words)


def test_runs_of_long_texts_and_of_no_text(spark):
    # One word a million times, and a passage of 2,000 words five times.
    passage = [f"w{i}" for i in range(2000)]
    docs = spark.createDataFrame([(1, "la " * 1_000_000), (2, " ".join(passage * 5 + ["end"]))], "doc_id long, text string")
    rows = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert [tuple(r) for r in rows[1].runs] == [(0, 1_000_000, 1)] and rows[1].text == "la"
    assert [tuple(r) for r in rows[2].runs] == [(0, 10_000, 2000)] and rows[2].text == " ".join([*passage, "end"])
    assert collapse_runs(odd_table(spark).limit(0)).collect() == []


def plain_collocations(rows, least, top, inside):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + size]) for size in (1, 2, 3) for i in range(len(words) - size + 1))
    best = {}
    for (lang, *words), n in counts.items():
        if len(words) < 2 or n < least:
            continue
        longer = [m for (other, *w), m in counts.items() if other == lang and len(words) == 2 and len(w) == 3 and words in (w[:2], w[1:]) and m >= least]
        if any(100 * m >= inside * n for m in longer):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, k = min((1_000_000 * n * n // (left * right), k) for k, (left, right) in enumerate(cuts))
        best.setdefault(lang, []).append((-score, -n, " ".join(words).encode(), *cuts[k]))
    return {(lang, i + 1, p.decode(), -n, left, right, totals[lang], -s) for lang, found in best.items() for i, (s, n, p, left, right) in enumerate(sorted(found)[:top])}


@pytest.mark.parametrize("sample", [0.5, 0.001])
def test_collocations_equal_those_of_counting_everything(spark, monkeypatch, sample):
    # With the tiny sample nothing is proposed, and every phrase comes from a further pass.
    monkeypatch.setattr(collocations, "SAMPLE", sample)
    random.seed(6)
    rows = [(t, None) for t in ODD]
    for i in range(400):
        words = random.choices(["New", "york", "new", "é", "of", "the", "state", "x"], [3, 3, 1, 1, 9, 9, 2, 5], k=random.randrange(30))
        rows.append(("".join(w + random.choice((" ", " ", " ", "  ", "\t", ", ", "\n", ".")) for w in words), random.choice(("en", "en", "fr", None, "und"))))
    docs = spark.createDataFrame([(i, t, lang, "z") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    got = collocations.collocations(docs, least=3, top=25, inside=50).collect()
    assert {tuple(r) for r in got} == plain_collocations(rows, 3, 25, 50) and len(got) == 75


def test_collocations_of_no_text(spark):
    assert collocations.collocations(odd_table(spark).limit(0)).collect() == []
    assert collocations.collocations(odd_table(spark).limit(3)).collect() == []


def test_piece_ids_and_texts_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    random.seed(8)
    parts = [*"aeinrst  \n'.,09ß中é😀▁\x00", "the", "ing", " return", "    ", "----", "====", "</s>", "tion", "́"]
    texts = ["".join(random.choices(parts, k=random.randrange(40))) for _ in range(3000)] + ODD
    docs = spark.createDataFrame([(i, t, None, "z") for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in pieces.encode_documents(docs, MODEL, end_id=2, decoded=True).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = [*library.encode(text or ""), 2]
        assert rows[i].ids == ids and rows[i].text == library.decode(ids)
    assert pieces.encode_documents(docs.limit(0), MODEL).collect() == []


def test_any_piece_ids_decode_as_in_the_library():
    library, model = sentencepiece.SentencePieceProcessor(model_file=MODEL), pieces.piece_model(MODEL)
    random.seed(9)
    for _ in range(2000):
        ids = [random.choice((random.randrange(32_000), random.randrange(3, 259), random.randrange(3))) for _ in range(random.randrange(1, 8))]
        assert model.decode(ids) == library.decode(ids)
