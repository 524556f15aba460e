"""Classifiers on held-out made-up texts, the vector search against all pairs, and the pipeline."""

import random

import numpy as np
import pytest

from convfunnel.llm import compression_quality, toxic_segments, vector_graph
from tests.llm.corpus import SCHEMA, components, documents


def texts(rng, n, marked):
    """Made-up texts; the marked ones hold a few words that the others never use."""
    plain = [f"{a}{b}" for a in ("ta", "re", "mo", "li", "su") for b in ("n", "ren", "dle", "st", "ck", "m")]
    out = []
    for _ in range(n):
        words = [rng.choice(plain) for _ in range(rng.randint(40, 120))]
        if marked:
            for _ in range(6):
                words.insert(rng.randrange(len(words)), rng.choice(["zorgblat", "zorgen", "vexnu"]))
        out.append(" ".join(words))
    return out


def accuracy(scores, n):
    return sum((r.score >= 0.5) == (r.doc_id >= n) for r in scores if r.doc_id < 2 * n) / (2 * n)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    labelled = [(t, y) for y in (0, 1) for t in texts(rng, 100, y)] + [(None, 0), ("", 0)]
    held = [*texts(rng, 40, 0), *texts(rng, 40, 1), "", None]
    docs = spark.createDataFrame(list(enumerate(held)), "doc_id long, text string")
    found = toxic_segments.toxicity_scores(docs, spark.createDataFrame(labelled, "text string, label int")).collect()
    assert accuracy(found, 40) >= 0.95
    assert all(0 <= r.score <= 1 for r in found) and all(r.score < 0.5 for r in found if r.doc_id >= 80)
    assert all(p.first_word <= p.last_word for r in found for p in r.passages)


def test_toxicity_in_scripts_without_spaces(spark):
    # made-up words of Chinese characters, written without spaces; toxic passages stand in the middle of texts
    rng = random.Random(3)
    signs = [chr(c) for c in range(0x4E00, 0x4E00 + 300)]
    harmless = ["".join(rng.sample(signs, 2)) for _ in range(400)]
    toxic = ["".join(rng.sample(signs, 2)) for _ in range(12)]

    def text(bad):
        words = rng.choices(harmless, k=60)
        return "".join(words[:30] + (rng.choices(toxic, k=8) if bad else []) + words[30:])

    labelled = [(text(i % 3 == 0), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame([(i, text(i % 2)) for i in range(100)], "doc_id long, text string")
    found = toxic_segments.toxicity_scores(docs, spark.createDataFrame(labelled, "text string, label int")).collect()
    assert sum((r.score >= 0.5) == bool(r.doc_id % 2) for r in found) >= 95
    assert all(r.passages for r in found if r.doc_id % 2 and r.score >= 0.5)


def test_toxicity_in_scripts_of_several_bytes_a_letter(spark):
    # made-up words in Greek letters; toxic and harmless ones begin with the same letters
    rng = random.Random(7)
    plain = [f"{a}{b}" for a in ("βλα", "κορ", "μιν", "ταν") for b in ("ος", "ιδα", "ερο", "υμα", "ων")]

    def some(n, marked):
        found = [[rng.choice(plain) for _ in range(rng.randint(40, 120))] for _ in range(n)]
        return [" ".join([*t[:20], *(rng.choices(["βλακζ", "κορκζ", "μινκζ"], k=6) if marked else []), *t[20:]]) for t in found]

    labelled = [(t, y) for y in (0, 1) for t in some(100, y)]
    docs = spark.createDataFrame(list(enumerate([*some(40, 0), *some(40, 1)])), "doc_id long, text string")
    found = toxic_segments.toxicity_scores(docs, spark.createDataFrame(labelled, "text string, label int")).collect()
    assert accuracy(found, 40) >= 0.95


def test_maximal_segments():
    # words 0, 1 and 10 score; the gap of eight words costs more than the last is worth
    found = toxic_segments.maximal_segments(np.array([0, 1, 10]), np.array([2.0, 2.0, 1.0]), 0.5)
    assert found == [(0, 1, 4.0), (10, 10, 1.0)]
    joined = toxic_segments.maximal_segments(np.array([0, 3]), np.array([2.0, 2.0]), 0.5)
    assert joined == [(0, 3, 3.0)]


def test_quality_on_held_out_texts(spark):
    rng = random.Random(4)

    def bad(n):
        return [" ".join(w.upper() + "!!" for w in t.split()) for t in texts(rng, n, False)]

    labelled = [(t, 1) for t in texts(rng, 100, False)] + [(t, 0) for t in bad(100)]
    held = [*bad(40), *texts(rng, 40, False), "", None]
    docs = spark.createDataFrame(list(enumerate(held)), "doc_id long, text string")
    found = compression_quality.compression_scores(docs, spark.createDataFrame(labelled, "text string, label int")).collect()
    assert accuracy(found, 40) >= 0.95
    assert len(found) == 82 and all(0 <= r.score <= 1 for r in found)


def test_every_labelled_text_reaches_its_dictionary():
    good = [f"<{i:04}>".encode() * 100 for i in range(2000)]
    bad, other = compression_quality._dictionaries([*good, b"short", b"x" * 900_000], np.array([1] * 2000 + [0, 0]))
    assert all(t[:6] in other for t in good) and b"short" in bad
    assert abs(len(bad) - len(other)) <= 2000


def test_scores_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "text string, label int")
    for scores in (compression_quality.compression_scores, toxic_segments.toxicity_scores):
        assert [r.score for r in scores(docs, none).collect()] == [0.5, 0.5]


@pytest.mark.parametrize("block", [1200, 250])
def test_vector_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_graph, "BLOCK_ROWS", block)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(900, 16))
    close = base[rng.integers(0, 40, 500)] + rng.normal(scale=0.12, size=(500, 16))
    dense = base[50] + rng.normal(scale=0.03, size=(700, 16))
    vectors = np.concatenate([base, close, dense, base[:5]]).astype(np.float32)
    rows = [(i, v.tolist(), int(i % 7 == 0)) for i, v in enumerate(vectors)]
    nan, inf = float("nan"), float("inf")
    odd = [[0.0] * 16, [nan] * 16, [inf] + [1.0] * 15, [None] + [1.0] * 15, [], None, [1.0, 2.0]]
    rows += [(10_000 + i, v, 0) for i, v in enumerate(odd)] + [(20_000, rows[0][1], None), (None, rows[0][1], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    result = vector_graph.near_duplicate_vectors(table)
    found = {r.vec_id: r for r in result.collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    label = np.arange(len(unit)) % 7 == 0
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    exact = linked.sum(axis=1)
    links = np.array([found[i].n_links for i in range(len(unit))])
    assert (links <= exact).all() and links.sum() >= 0.99 * exact.sum()
    expected = components(list(range(len(unit))), lambda a, b: linked[a, b])
    assert np.mean([found[i].component_id == expected[i] for i in expected]) >= 0.99
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in found if i is not None and i >= 10_000)
    assert len(found) == len(rows)
    recall, audited = vector_graph.audited_recall(table, result)
    assert recall >= 0.9 and audited >= 500


def test_recall_is_unknown_without_links(spark):
    rows = [(i, [float(i == k) for k in range(8)], 0) for i in range(8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert vector_graph.audited_recall(table, vector_graph.near_duplicate_vectors(table)) == (None, 0)


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_graph.near_duplicate_vectors(none).count() == 0


def test_pipeline_stages_keep_the_columns(spark, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([*documents(), documents()[0]], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, seen = docs.columns, {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns
        left = [r.doc_id for r in docs.collect()]
        assert left and set(left) <= seen
        if name == "near dedup":
            assert len(left) == len(set(left))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
