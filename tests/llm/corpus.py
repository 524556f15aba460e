"""Made-up documents for the tests of the corpus operators, and plain Python readings of them."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, part string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def documents(seed=1, n=60):
    """Random texts with exact and near copies, null and odd texts, missing columns and clashing names."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abdeilmnorstuéü") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    texts = []
    for _ in range(n):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(20, 160))]
        texts.append(" ".join(words).capitalize() + ".")
        if rng.random() < 0.3:
            texts.append(texts[-1])
        while rng.random() < 0.5:
            at = rng.randrange(len(words))
            words = [*words[:at], rng.choice(vocabulary), *words[at + 1 :]]
            texts.append(" ".join(words).capitalize() + ".")
    odd = [None, "", " \n\t", "one", "One", "one two three", "a b c d e", "x " * 3000, "#$%\n#$%\na\x0bb  c", "日本 語\xa0x"]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None]), 1, 2, "p") for i, t in enumerate([*texts, *odd])]
    return rows


def words(text):
    return WORD.findall(text or "")


def shingles(text):
    found = words((text or "").translate(LOWER))
    if len(found) < 5:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)}


def components(nodes, linked):
    """The smallest reachable node of each node, by comparing all pairs."""
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {n: top(n) for n in nodes}
