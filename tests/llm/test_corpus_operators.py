"""The corpus operators on small made-up texts, against plain brute force."""

import collections
import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from hirelens.llm import (
    byte_pairs,
    code_search,
    interpolated_lm,
    length_buckets,
    line_quality,
    near_copies,
    repeated_passages,
    rule_votes,
    shard_tree,
    web_archive,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _extra string"
BLANK = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return BLANK.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: prose, copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéßnrst") for _ in range(rng.randint(2, 8)))
    vocabulary = [word() for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n)).capitalize() + "."
    texts = [prose(rng.randint(30, 90)) for _ in range(30)]
    base = prose(80)
    for _ in range(12):
        changed = base.split(" ")
        changed[rng.randrange(len(changed))] = "changed"
        texts.append(" ".join(changed))
    passage = prose(60)
    texts += [f"{prose(20)}\n{passage}\n{prose(20)}" for _ in range(3)]
    texts += [texts[0], texts[0], None, "", " \t\n", "one", "One", "NaN", "a\x0bb\x0cc", "x" * 70_000, "ab " * 3000, "\n\n", "é" * 250]
    texts += [" ".join(f"{w}***" for w in prose(60).split()), " ".join(f"{w.upper()}!!" for w in prose(60).split())]
    return [(i, t, None, "s", len(t or ""), "e") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_rule_measures(docs, rows):
    out = {r.doc_id: r for r in rule_votes.judge(docs).collect()}
    for i, text, *_ in rows:
        words = BLANK.findall(text or "")
        windows = collections.Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if BLANK.search(x)]
        r = out[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert out[0].kept and not out[len(rows) - 1].kept and not out[len(rows) - 2].kept


def test_short_clean_texts_pass_the_filter(spark):
    # Made-up texts: long and short prose, and symbol junk.
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choice("abdeorst") for _ in range(5)) for _ in range(n)) + "."
    texts = [prose(50) for _ in range(60)] + [prose(12) for _ in range(20)] + ["#*$ %&| <>! " * 15 for _ in range(20)]
    docs = spark.createDataFrame([*enumerate(texts), (100, ""), (101, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in rule_votes.keep_good(docs).collect()) == list(range(80))


@pytest.mark.parametrize("limits", [(20_000, 20_000_000), (4, 300)])  # the second cuts the groups
def test_near_copies_match_all_pairs(docs, rows, limits, monkeypatch):
    monkeypatch.setattr(near_copies, "GROUP", limits[0])
    monkeypatch.setattr(near_copies, "GROUP_SHINGLES", limits[1])
    sets = {i: set(zip(t, t[1:])) if len(t := tokens(text)) > 1 else {tuple(t)} - {()} for i, text, *_ in rows}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    out = near_copies.near_copies(docs, 2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets
    }
    kept = near_copies.keep_first(docs, 2)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in root if root[i] == i)


def test_only_near_copies_become_candidates(spark):
    # Made-up texts: all share a third of their word pairs, and the last two nearly all of them.
    common = [f"w{i}" for i in range(100)]
    texts = [" ".join([*common, *(f"own{t}x{i}" for i in range(100))]) for t in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (60, texts[-1] + " end")], "doc_id long, text string")
    nodes = near_copies.signed_texts(docs, 2).cache()
    found = near_copies.candidate_groups(nodes).join(nodes, "node").collect()
    assert sorted(r.doc_id for r in found) == [59, 60]
    blank = spark.createDataFrame([(0, ""), (1, None)], docs.schema).coalesce(1)
    assert [(r.n_shingles, r.node, r.bands) for r in near_copies.signed_texts(blank, 2).collect()] == [(0, None, None)] * 2


def test_one_near_copy_stays_without_own_ids(spark):
    words = [f"w{i}" for i in range(60)]
    copies = lambda own, ids: [(i, " ".join([own, *words, f"end{k}"])) for k, i in enumerate(ids)]
    other = " ".join(reversed(words))
    odd = [*copies("a", [None, None, None]), (7, other), (7, other + " end"), (None, other + " x")]
    kept = near_copies.keep_first(spark.createDataFrame(odd, "doc_id long, text string"), 2).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["7", "None"]


def test_anchors_need_little_memory_however_many_texts_a_batch_holds():
    # Made-up texts, 4 MB in all.
    data = np.random.default_rng(3).bytes(2 << 20).hex()
    batch = pa.RecordBatch.from_arrays([pa.array([data[k : k + 4096] for k in range(0, len(data), 4096)])], ["text"])
    tracemalloc.start()
    with np.errstate(over="ignore"):
        found = sum(len(b) for b in repeated_passages._anchored(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 0 and peak < 40 << 20


@pytest.mark.parametrize("shard", [1 << 20, 1000])  # the second parts most copies
def test_repeated_passages_match_all_windows(docs, rows, shard, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD", shard)
    data = {i: (text or "").encode() for i, text, *_ in rows}
    seen = collections.Counter(x[k : k + 200] for x in data.values() for k in range(len(x) - 199))
    for r in repeated_passages.with_spans(docs).collect():
        x, spans = data[r.doc_id], []
        for k in range(len(x) - 199):
            if seen[x[k : k + 200]] > 1:
                if spans and k <= spans[-1][1]:
                    spans[-1][1] = k + 200
                else:
                    spans.append([k, k + 200])
        assert [list(s) for s in r.spans] == spans, r.doc_id
    assert repeated_passages.without_repeats(docs).columns == docs.columns


def test_language_model_counts(docs, rows):
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i, *_ in rows}
    texts = {i: [*tokens(text), None] for i, text, *_ in rows}
    counts = collections.Counter(w for i, t in texts.items() if not held[i] for w in t)
    n, v = sum(counts.values()), len(counts)
    for r in interpolated_lm.score(docs).collect():
        t = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(t), n)
        assert r.n_known == sum(counts[w] > 0 for w in t)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t))
        assert r.score < 0


def test_byte_pairs_match_merges(spark, docs, rows):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_pairs.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY))
    own = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_pairs.Encoder(ranks)
    for r in byte_pairs.encoded(docs.filter("doc_id % 3 = 0"), ranks).collect():
        assert r.ids == own.encode_ordinary(r.text or "")
        assert encoder.decode(r.ids).decode() == (r.text or "")


def test_line_quality_learns_symbols(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abdeorst") for _ in range(5))
    texts = [(i, " ".join(word() + ("" if i % 4 else "***") for _ in range(40)) + ".") for i in range(200)]
    docs = spark.createDataFrame([*texts, (500, None), (501, ""), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in texts] + [(None, 1), (3, None)], "doc_id long, quality int")
    out = line_quality.with_score(docs, line_quality.learn(docs, labels)).collect()
    assert len(out) == 203 and all(0 <= r.score <= 1 for r in out)
    assert all((r.score >= 0.3) == (r.doc_id % 4 > 0) for r in out if r.doc_id is not None and r.doc_id < 200)


def test_bucket_boundaries_are_optimal():
    from itertools import combinations

    rng = np.random.default_rng(1)
    lengths, counts = np.arange(8, 88, 8), rng.integers(1, 50, 10)
    cost = lambda ends: sum(c * min(e for e in ends if e >= n) for n, c in zip(lengths, counts))
    best = min(cost((*some, 80)) for some in combinations(lengths[:-1].tolist(), 3))
    assert cost(length_buckets.boundaries(lengths, counts, 4)) == best


def test_filters_keep_columns_of_any_name(spark, rows):
    names = ["_score", "score", "_may", "_id", "_hash", "_text", "_spans", "spans", "other_columns"]
    given = spark.createDataFrame([(i, t, *[f"{n} {i}" for n in names]) for i, t, *_ in rows], ["doc_id", "text", *names])
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, quality int")
    filters = [
        rule_votes.keep_good,
        lambda docs: line_quality.keep_good(docs, labels),
        near_copies.keep_first,
        repeated_passages.without_repeats,
    ]
    for keep in filters:
        kept = keep(given)
        assert kept.columns == given.columns
        out = kept.collect()
        assert out and all(r[n] == f"{n} {r.doc_id}" for r in out for n in names)


def test_packing_places_every_byte(docs, rows):
    out = length_buckets.pack(docs, longest=4096, batch_tokens=16_384).collect()
    sizes = collections.Counter()
    for r in out:
        sizes[r.doc_id] += r.n_tokens
        assert r.n_tokens <= r.bucket
    assert sizes == {i: len((t or "").encode()) for i, t, *_ in rows}
    assert len({(r.bucket, r.batch, r.slot) for r in out}) == len(out)
    assert all(r.bucket * (r.slot + 1) <= 16_384 for r in out)


def test_packed_pieces_hold_their_bytes(spark):
    texts = ["é" * 50, "abc" * 40, "short", "", None, "abc" * 40]
    odd = spark.createDataFrame([(i, t) for i, t in zip([1, 1, None, None, 2, None], texts)], "doc_id long, text string")
    out = length_buckets.pack(odd, longest=33).collect()
    assert all(len(r.tokens) == r.n_tokens for r in out)
    cut = lambda i, x: [(i, k, bytes(x[33 * k : 33 * k + 33])) for k in range(max(1, -(-len(x) // 33)))]
    expected = [piece for r in odd.collect() for piece in cut(r.doc_id, (r.text or "").encode())]
    assert collections.Counter((r.doc_id, r.piece, bytes(r.tokens)) for r in out) == collections.Counter(expected)


def test_added_shard_only_takes_rows(docs, rows):
    out = shard_tree.shard(docs, shard_tree.even_tree(16), 16).collect()
    assert all(r.grown_shard in (r.shard, 16) for r in out)
    for shard in {r.shard for r in out}:
        slots = sorted(r.slot for r in out if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.doc_id: r.text_crc32 for r in out} == {i: zlib.crc32((t or "").encode()) for i, t, *_ in rows}


def test_nearest_codes_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 40)).round(3)
    vectors[50:90] = vectors[0]
    data = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows = spark.createDataFrame([*data, (900, None), (901, []), (None, [1.0])], "id long, vector array<double>")
    out = code_search.nearest_codes(rows, rows.filter("id % 50 = 0"), 7).collect()
    for q in range(0, 300, 50):
        far = ((vectors > 0) != (vectors[q] > 0)).sum(axis=1)
        best = sorted((int(far[i]), i) for i in range(300) if i != q)[:7]
        assert sorted((r.distance, r.id) for r in out if r.query_id == q) == best


def test_longer_codes_find_more_of_the_nearest_vectors(spark):
    vectors = np.random.default_rng(6).normal(size=(200, 24)).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<float>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = {(q, int(i)) for q in range(0, 200, 20) for i in np.argsort(-unit @ unit[q])[1:6]}
    hits = lambda planes: len(nearest & {(r.query_id, r.id) for r in code_search.nearest_codes(rows, rows.filter("id % 20 = 0"), 5, planes).collect()})
    assert hits(1000) >= 35 > hits(0)


def test_archives_round_trip(spark, scratch_dir):
    pages = [(1, "u", "x" * 2000), (2, "u", "x" * 2000), (5, None, "x" * 2000), (3, "v", "y"), (4, "v", "y"), (6, "v", None)]
    pages += [(None, "n", "n"), (None, "m", "x" * 2000), (None, "m", "z" * 2000), (None, "n", "z" * 2000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    root = os.path.join(scratch_dir, "archives")
    found = web_archive.read_archives(web_archive.write_archives(df, root), root).collect()
    nameless = sorted((r.url, r.refers_to or 0, r.payload or b"") for r in found if r.page_id is None)
    assert nameless == [("m", 0, b"z" * 2000), ("m", 5, b""), ("n", 0, b"n"), ("n", 0, b"z" * 2000)]
    out = {r.page_id: r for r in found if r.page_id is not None}
    assert {i: r.refers_to for i, r in out.items()} == {1: 5, 2: 5, 3: None, 4: None, 5: None, 6: None}
    for i, _, html in pages[:6]:
        assert out[i].payload_digest == hashlib.sha1((html or "").encode()).hexdigest()
        assert out[i].payload == (None if i in (1, 2) else (html or "").encode())
    again = os.path.join(scratch_dir, "again")
    sums = lambda m: sorted((r.file, r.sha256) for r in m.collect())
    assert sums(web_archive.write_archives(df.repartition(5), again)) == sums(spark.read.parquet(f"{root}/manifest"))


@pytest.mark.parametrize(
    "operator",
    [
        rule_votes.judge,
        near_copies.near_copies,
        near_copies.keep_first,
        repeated_passages.with_spans,
        interpolated_lm.score,
        length_buckets.pack,
        lambda d: shard_tree.shard(d, shard_tree.even_tree(4), 4),
    ],
)
def test_empty_table(empty, operator):
    assert operator(empty).collect() == []


def test_rows_without_id_and_repeated_rows(spark, rows):
    odd = spark.createDataFrame([rows[0], rows[0], (None, *rows[1][1:]), (None, None, None, None, None, None)], SCHEMA)
    assert near_copies.keep_first(odd).count() == 3
    assert repeated_passages.with_spans(odd).count() == 4
    assert interpolated_lm.score(odd).count() == 4
    assert rule_votes.judge(odd).count() == 4
    assert length_buckets.pack(odd).count() == 4
