"""Vector codes, line quality and infilling against brute force, on small rows made up here."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from mercato.llm import infilling, line_quality, vector_codes

VECTORS = "vec_id long, v array<float>, label string, code string, id int"


def brute_codes(rows, parts=8, entries=16, rounds=6):
    """Code and error by vector id, and the digest of the final entries; rows are (id, vector)."""
    rows = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows)
    size = len(rows[0][1]) // parts
    codes, errors, final = {i: "" for i, _ in rows}, Counter(), []
    for p in range(parts):
        own = {i: v[p * size : (p + 1) * size] for i, v in rows}
        book = [own[i] for i, _ in rows[:entries]]
        for step in range(rounds + 1):
            near = {i: min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book)) for i, v in own.items()}
            if step < rounds:
                groups = {k: [own[i] for i in own if near[i][1] == k] for k in range(len(book))}
                book = [[sum(c) // len(c) for c in zip(*groups[k])] if groups[k] else e for k, e in enumerate(book)]
        for i, (distance, k) in near.items():
            codes[i] += f"{k:02x}"
            errors[i] += distance
        final += [x for e in book for x in e]
    return codes, errors, hashlib.sha256(",".join(map(str, final)).encode()).hexdigest()


@pytest.mark.parametrize("n", [5, 90])
def test_vector_codes_equal_brute_force(spark, n):
    rng = random.Random(n)
    good = [(i, [rng.choice([-0.5, 0.25, rng.uniform(-1, 1)]) for _ in range(16)], rng.choice(["a", "b", None])) for i in range(n)]
    good += [(n, good[0][1], "a"), (n + 1, [0.0] * 16, None)]
    good = [(i, np.array(v, np.float32).tolist(), g) for i, v, g in good]
    left_out = [(900, None, "a"), (901, [None] * 16, "a"), (902, [math.nan] * 16, "b"), (903, [1.0] * 15 + [-math.inf], "b"), (904, [1.0], None), (905, [], None)]
    found = vector_codes.compress(spark.createDataFrame([(*r, "x", None) for r in good + left_out], VECTORS), "v").collect()
    codes, errors, digest = brute_codes([(i, v) for i, v, _ in good])
    totals = Counter()
    for i, _, g in good:
        totals[g] += errors[i]
    assert Counter(map(tuple, found)) == Counter((i, g, codes[i], errors[i], totals[g], digest) for i, _, g in good)


def test_vector_codes_of_odd_tables(spark):
    assert vector_codes.compress(spark.createDataFrame([], VECTORS), "v").count() == 0
    large = vector_codes.compress(spark.createDataFrame([(1, [3e38, -3e38, 0.1], "a", None, None), (1, [0.0, 0.0, 0.1], "a", None, None)], VECTORS), "v")
    assert [r.error for r in large.collect()] == [0, 0]  # two entries, two vectors of fewer dimensions than parts


DOCS = "doc_id long, text string, form string, output string, n int"
ODD_TEXTS = [
    None, "", " ", "\n\n a\t", "word", "é", "  ünï  cödé   x　y ", "has <P> inside", "<S>", "ends with <", "<P", "P>x <", "\x0b\x0c a \x1c b",
    "long " * 300_000, "x" * 5_000_000, "same text", "same text",
]


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice(["a", "bc", " ", "\n", "é", "<", "S>", "  "]) for _ in range(rng.randrange(40)))) for i in range(300)]
    rows += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id here"), (None, None), rows[0]]
    return rows, spark.createDataFrame([(*r, "a", "b", None) for r in rows], DOCS).repartition(3)


def brute_infill(doc_id, text):
    text = text or ""
    ends = [0, *(m.end() for m in re.finditer(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text))]
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    low, high = sorted(x % len(ends) for x in h[:2])
    prefix, middle, suffix = text[: ends[low]], text[ends[low] : ends[high]], text[ends[high] :]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return (doc_id, len(ends) - 1, "plain", None, None, text)
    if h[3] % 100 < 80:
        return (doc_id, len(ends) - 1, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
    return (doc_id, len(ends) - 1, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")


def test_infilled_texts_equal_brute_force_and_can_be_restored(spark, texts):
    rows, table = texts
    found = infilling.restore(infilling.infill(table)).collect()
    expected = Counter((*brute_infill(*r), r[1] or "") for r in rows)
    assert Counter(map(tuple, found)) == expected
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infilling.restore(infilling.infill(table.limit(0))).count() == 0


def test_every_line_is_judged_with_its_neighbours():
    rng = np.random.default_rng(1)
    n_lines, steps = np.array([3, 1, 4]), rng.normal(size=(2, 2))
    odds = rng.normal(size=8) * 2
    labels = np.array([1, 0, 0])
    chance, value, by_odds, by_steps = line_quality.good_lines(odds, n_lines, steps, labels)

    def paths(own):
        """Weight of every sequence of good and bad lines."""
        return {
            tuple(path): math.exp(sum(o for o, good in zip(own, path) if good) + sum(steps[a, b] for a, b in zip(path, path[1:])))
            for path in ([k >> i & 1 for i in range(len(own))] for k in range(1 << len(own)))
        }

    at = likelihood = 0
    for n, label in zip(n_lines, labels):
        weights = paths(odds[at : at + n])
        total, good = sum(weights.values()), weights[(1,) * n]
        assert chance[at : at + n] == pytest.approx([sum(w for path, w in weights.items() if path[i]) / total for i in range(n)])
        likelihood += math.log(good / total if label else 1 - good / total)
        at += n
    assert value == pytest.approx(likelihood)
    for k in range(8):  # slopes against small steps
        near = [line_quality.good_lines(odds + d * (np.arange(8) == k), n_lines, steps, labels)[1] for d in (1e-5, -1e-5)]
        assert by_odds[k] == pytest.approx((near[0] - near[1]) / 2e-5, abs=1e-6)
    for k in range(4):
        near = [line_quality.good_lines(odds, n_lines, steps + d * (np.arange(4) == k).reshape(2, 2), labels)[1] for d in (1e-5, -1e-5)]
        assert by_steps.ravel()[k] == pytest.approx((near[0] - near[1]) / 2e-5, abs=1e-6)


def test_lines_cover_all_bytes_and_long_ones_are_continued(monkeypatch):
    monkeypatch.setattr(line_quality, "LONGEST_LINE", 4)
    texts = [b"", b"ab\n", b"abcdefghi", b"\n\nx", b""]
    begins = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts, sizes, n_lines = line_quality.split_lines(data, begins)
    assert n_lines.tolist() == [1, 2, 3, 3, 1]
    assert [bytes(data[a : a + s]) for a, s in zip(starts, sizes)] == [b"", b"ab\n", b"", b"abcd", b"efgh", b"i", b"\n", b"\n", b"x", b""]


def test_quality_of_held_out_texts(spark):
    rng = random.Random(7)
    nouns = ["tree", "river", "stone", "cloud", "bird", "house", "road", "lamp", "wind", "sea", "salt", "moon"]

    def line(bad):
        words = [rng.choice(nouns) for _ in range(rng.randrange(4, 15))]
        return "!! ".join(words).upper() if bad else " ".join(words) + "."

    rows = []
    for i in range(600):  # bad texts have some good lines
        bad = i % 3 == 0
        rows.append((i, "\n".join(line(bad and (k == 0 or rng.random() < 0.7)) for k in range(rng.randrange(1, 9))), int(not bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = table.where("doc_id < 300").select("doc_id", "quality")
    odd_labels = spark.createDataFrame([(None, 0), (1, None), (77777, 1)], labels.schema)
    odd = spark.createDataFrame([(None, None, None), (5000, "", None), (5001, "\n" * 100_000, None), (5002, "word " * 500_000, None)], table.schema)
    field = line_quality.fit(table, labels.union(odd_labels))
    found = line_quality.score(table.union(odd).withColumnRenamed("quality", "score"), field).collect()
    assert len(found) == 604 and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.doc_id is not None and 300 <= r.doc_id < 600]
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held) >= 0.95 * len(held)
    text = {i: t.split("\n") for i, t, _ in rows}
    right = [(p >= 0.5) == (not own.isupper()) for r in held for p, own in zip(r.line_quality, text[r.doc_id], strict=True)]
    assert sum(right) >= 0.9 * len(right)  # lines have no labels of their own
    assert line_quality.score(table.limit(0), field).count() == 0
    assert {r.score for r in line_quality.score(table, line_quality.fit(table, labels.limit(0))).collect()} == {0.5}
