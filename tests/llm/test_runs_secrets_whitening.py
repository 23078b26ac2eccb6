"""Periodic runs, secrets and whitening against plain calculation."""

import hashlib
import random
import re

import numpy as np
import pytest

from hirelens.llm import embedding_whitening, periodic_runs, secret_scan


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(24, 3 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.fixture(scope="module")
def repetitive():
    """Made-up texts of few words in which parts repeat."""
    rng = random.Random(3)
    texts = []
    for _ in range(300):
        words, kinds = [], rng.randint(1, 9)
        while len(words) < rng.randint(1, 250):
            part = [f"w{rng.randrange(kinds)}" for _ in range(rng.randint(1, 50))]
            words += (part * 8)[: rng.randint(1, 6 * len(part))]
        texts.append(" ".join(words))
    return texts + ["a " * 100, "a\tb\n" * 20, "Ab ab " * 12, "é " * 23, "é " * 24, "", " \n", None, "x" * 70_000, "a b c " * 20_000]


@pytest.mark.parametrize("at_once", [1 << 17, 300])
def test_runs_match_all_periods(repetitive, at_once, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", at_once)
    texts = [(text or "").encode().split() for text in repetitive[:-1]]
    found = list(periodic_runs.runs_of_texts(texts))
    assert found == [sorted(plain_runs(words), key=lambda r: (r[0], r[2])) for words in texts]
    assert sum(map(len, found)) > 300


def test_transform_gives_exact_sums():
    rng = np.random.default_rng(1)
    blocks = rng.integers(1, 3, (200, 8)).astype(np.uint64)
    windows = rng.integers(1, 3, (200, 16)).astype(np.uint64)
    expected = [(r, d) for r in range(200) for d in range(8) if (windows[r, d : d + 8] == blocks[r]).all()]
    assert list(zip(*(a.tolist() for a in periodic_runs.occurrences(blocks, windows)))) == expected
    x = rng.integers(0, 2013265921, (3, 32)).astype(np.uint64)
    assert (periodic_runs.inverse_transform(periodic_runs.transform(x)) == x).all()


def test_runs_of_documents(spark, repetitive):
    docs = spark.createDataFrame([(i, t, "own", 1, "p") for i, t in enumerate(repetitive)], "doc_id long, text string, runs string, out int, period string")
    found = {r.row.doc_id: r for r in periodic_runs.with_runs(docs.repartition(3)).collect()}
    summaries = {r.doc_id: r for r in periodic_runs.summary(docs).collect()}
    for i, text in enumerate(repetitive):
        words = (text or "").split() if i < len(repetitive) - 1 else []
        if not words:
            continue
        runs = plain_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        r, s = found[i], summaries[i]
        assert (r.row.text, r.row.runs, r.row.out, r.row.period) == (text, "own", 1, "p")
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert s.collapsed_sha256 == hashlib.sha256(r.collapsed.encode()).hexdigest()
        assert s.n_runs == len(runs)
        if runs:
            start, length, period = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]))
            assert (s.start, s.length, s.period, s.exponent_milli) == (start, length, period, 1000 * length // period)
    long = summaries[len(repetitive) - 1]
    assert (long.n_runs, long.start, long.length, long.period, long.exponent_milli) == (1, 0, 60_000, 3, 20_000_000)
    nothing = hashlib.sha256(b"").hexdigest()
    for i in (k for k, t in enumerate(repetitive) if not (t or "").strip()):
        assert tuple(summaries[i])[1:] == (0, None, None, None, None, nothing, nothing)
    assert periodic_runs.summary(docs.limit(0)).collect() == []


def prose(rng, n):
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 18))) for _ in range(n))


@pytest.fixture(scope="module")
def secretive():
    """Made-up texts; a third hold a made-up token."""
    rng = random.Random(8)
    texts = []
    for i in range(900):
        middle = "token = \"%040x\"" % rng.getrandbits(160) if i % 3 == 0 else str(rng.getrandbits(53))
        texts.append(f"{prose(rng, 15)} {middle} {prose(rng, 15)}")
    return texts


def test_patterns():
    # All secrets here are made up for the test.
    cases = {
        'Password: "abcd1234"': [(0, 19, "assign")],
        "token = short7c": [],
        "token = api_key = abcdefgh1": [],  # the first match takes the second name as its value
        "API-KEY=abcdefgh apikey=abcdefgh": [(17, 32, "assign")],
        "AKIA0123456789AB AKIA0123456789A": [(0, 16, "access")],
        "é " + "0f" * 16 + "g": [(2, 34, "hex")],
        "secret=" + "a1" * 20: [(0, 47, "assign"), (7, 47, "hex")],
        "to\u212aen = abcdefgh": [],  # a Kelvin sign is no k
        "": [],
    }
    for text, expected in cases.items():
        assert [f[:3] for f in secret_scan.pattern_findings(text)] == expected, text


def test_learned_secrets(spark, secretive):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(secretive)], "doc_id long, text string, findings string")
    model = secret_scan.learn(secret_scan.label(docs.repartition(3)))
    rng = random.Random(9)
    unseen = []  # bare made-up tokens, which no pattern finds, and clean texts
    for i in range(300):
        middle = "%040X" % rng.getrandbits(160) if i % 2 else prose(rng, 2)
        unseen.append(f"{prose(rng, 15)} {middle} {prose(rng, 15)}")
    hits = [bool(found) for found in model.findings(unseen)]
    assert sum(hits[1::2]) >= 0.9 * 150 and sum(hits[::2]) <= 0.03 * 150

    odd = [(0, None, "x"), (1, "", "x"), (2, "q" * 200_000, "x"), (3, unseen[1], "x"), (4, secretive[0], "x"), (4, secretive[0], "x")]
    out = secret_scan.with_findings(spark.createDataFrame(odd, docs.schema), model).collect()
    assert [r.row.findings for r in out] == ["x"] * 6
    assert [{f.kind for f in r.findings} for r in out] == [set(), set(), set(), {"learned"}, {"assign", "hex"}, {"assign", "hex"}]
    value = re.search("[0-9A-F]{40}", unseen[1])
    assert [(f.start, f.end) for f in out[3].findings] == [value.span()]


def test_without_labelled_findings_patterns_alone_count(spark):
    docs = spark.createDataFrame([(1, "passwd=abcdefgh12 " + "Zk3v" * 8)], "doc_id long, text string")
    for known in (docs, docs.limit(0)):
        model = secret_scan.learn(secret_scan.label(known))
        assert [f["kind"] for f in model.findings([docs.first().text])[0]] == ["assign"]
    assert secret_scan.with_findings(docs.limit(0), model).count() == 0


def test_all_findings_count(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "TASK", 300_000)  # several tasks learn
    rng = random.Random(5)  # made-up tokens and numbers, with some that look alike
    rows = [(" id ", ("%020x" if i % 2 and i % 50 > 1 else "%d") % rng.getrandbits(80), " ", i % 2 == 1) for i in range(20_000)]
    model = secret_scan.learn(spark.createDataFrame(rows, secret_scan.LABELLED))
    held_out = [r[:3] for r in rows if r[3] and hashlib.sha256(r[1].encode()).digest()[0] % 10 > 7]
    found = (model.probabilities(held_out) >= model.threshold - 1e-12).sum()
    assert found == int(np.ceil(secret_scan.RECALL * len(held_out)))


def test_threshold_keeps_recall():
    rng = random.Random(2)
    parts = [(" id ", "%020x" % rng.getrandbits(80) if i % 2 else str(rng.getrandbits(66)), " ") for i in range(2000)]
    model = secret_scan.fit_secrets(parts, np.arange(2000) % 2 == 1)
    chances = model.probabilities(parts[1::2])
    assert (chances >= model.threshold).mean() >= 0.97


def test_eigenvalue_counts_and_vectors():
    rng = np.random.default_rng(4)
    turn = np.linalg.qr(rng.standard_normal((12, 12)))[0]
    for values in (np.arange(12.0), np.ones(12), [9, 9, 9, 4, 4, 1, 0, 0, 0, 0, 0, 0], np.zeros(12), 10.0 ** -np.arange(12)):
        values = np.sort(values)[::-1]
        matrix = turn * values @ turn.T
        matrix = (matrix + matrix.T) / 2
        for shift in rng.uniform(-0.1, 10, 20):
            assert embedding_whitening.eigenvalues_above(matrix, shift) == (values > shift).sum()
        found, vectors = embedding_whitening.leading_eigenvectors(matrix, 5)
        expected = values[values > 1e-12][:5]
        assert np.allclose(found, expected, atol=1e-12)
        assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
        assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12)
    assert embedding_whitening.eigenvalues_above(np.array([[0.0, 1], [1, 0]]), 0) == 1  # no pivot on the diagonal


def test_whitening_matches_plain_eigenvectors(spark):
    rng = np.random.default_rng(6)
    vectors = (rng.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 0.5] + 1000).tolist()
    rows = [(i, v, "own") for i, v in enumerate(vectors)] + [(0, vectors[0], None), (None, vectors[1], "own")]
    bad = [None, [], [1.0] * 5, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] + [1.0] * 5, [1e30] * 6]
    schema = "vec_id long, embedding array<double>, whitened string"
    given = spark.createDataFrame(rows + [(1000 + i, v, "bad") for i, v in enumerate(bad)], schema).repartition(4)
    out, learned = embedding_whitening.whitened(given, components=4)
    out = out.collect()

    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    n, sums = len(np.unique(x, axis=0)), np.unique(x, axis=0).sum(axis=0)
    centred = np.unique(x, axis=0) - sums / n
    values, turned = np.linalg.eigh(centred.T @ centred / n)
    expected = (x - sums / n) @ turned[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert learned.n == n and learned.identity_error < 1e-9 and len(out) == len(rows)
    own = {r.row.vec_id: r for r in out if r.row.vec_id is not None}
    got = np.array([own[i].whitened for i in range(300)])
    assert np.allclose(np.abs((got * expected).sum(axis=0)), (expected**2).sum(axis=0))
    assert [own[i].deviation for i in range(300)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert {r.row.whitened for r in out} == {"own", None}


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [[], []]])
def test_whitening_without_variance(spark, vectors):
    given = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    assert embedding_whitening.whitened(given)[0].count() == 0


def test_far_deviations_are_null(spark):
    given = spark.createDataFrame([(0, [0.0]), (1, [1e9]), (2, [1.0])], "vec_id long, embedding array<double>")
    out = {r.row.vec_id: r.deviation for r in embedding_whitening.whitened(given)[0].collect()}
    x = [1_000_000, 64 * 10**9 + 1_000_000, 1_000_064]
    exact = [(3 * v - sum(x)) ** 2 for v in x]
    assert out == {i: d if d < 2**63 else None for i, d in enumerate(exact)}
