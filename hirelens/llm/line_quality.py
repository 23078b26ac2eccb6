"""Document quality from a linear-chain conditional random field over lines.

The field labels every line of a text good or bad from measures of the line and
of its neighbours, and from the label next to it. The forward-backward algorithm
gives each line's probability of being good; weighted by line length, these make
the document's score.

Only the labels of documents are known. The field first learns with every line
labelled like its document. In documents labelled bad it then takes the lines
that look good as good, all but the worst one, and learns again.

Fitting uses a sample of ``SAMPLE_DOCUMENTS`` labelled documents of at most
``SAMPLE_LINES`` lines; scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.byte_words import mixed, text_blocks
from hirelens.llm.common import apart, in_fold, table

SAMPLE_DOCUMENTS = 4000
SAMPLE_LINES = 200
HELD_OUT_FOLDS = 5  # fold 0 of these is never learned from
GOOD_FROM = 0.3

MEASURES = 12
_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 128)
_COUNTED = [
    (_BYTES >= 65) & (_BYTES <= 90),  # capitals
    np.isin(_BYTES, list(b"#*$%&|<>")),
    np.isin(_BYTES, list(b"!?")),
    np.isin(_BYTES, list(b".,;:")),
    (_BYTES >= 48) & (_BYTES <= 57),
    _LETTER,
]
_BLANK = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_CODES = mixed(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(8)


def _repeated(owner: np.ndarray, value: np.ndarray) -> np.ndarray:
    """True where the same ``value`` occurs elsewhere with the same ``owner``."""
    key = mixed(owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + value)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    out = np.zeros(len(key), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def line_measures(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the lines of a block of texts: measures between 0 and 1, lengths in
    bytes, and where each text's lines begin. Every text has a line at least."""
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate([offsets[:-1], breaks]), kind="stable")
    # A text's own start comes before a break at the same place that ends the text before it.
    first = np.searchsorted(breaks, offsets[:-1], "left") + np.arange(len(offsets) - 1)
    ended = np.isin(breaks, offsets[1:])  # a last line without content
    if ended.any():
        breaks = breaks[~ended]
        starts = np.sort(np.concatenate([offsets[:-1], breaks]), kind="stable")
        first = np.searchsorted(breaks, offsets[:-1], "left") + np.arange(len(offsets) - 1)
    first = np.append(first, len(starts))
    ends = np.append(starts[1:], len(data))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))

    def per_line(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        sums = np.zeros(len(data) + 1, dtype)
        np.cumsum(values, out=sums[1:], dtype=dtype)
        return sums[ends] - sums[starts]

    inside = ~_BLANK[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    codes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data], out=codes[1:])
    word = codes[end] - codes[begin] + (end - begin).astype(np.uint64)
    line = np.searchsorted(starts, begin, "right") - 1
    n_words = np.bincount(line, minlength=len(starts))
    echo = np.zeros(len(word), bool)
    echo[1:] = (word[1:] == word[:-1]) & (line[1:] == line[:-1])
    pair = word.copy()
    pair[1:] += mixed(word[:-1])
    again = _repeated(text[line], pair)
    same_line = _repeated(text, codes[ends] - codes[starts]) & (n_words > 2)

    size, n = np.maximum(ends - starts, 1), np.maximum(n_words, 1)
    capitals, symbols, shouts, points, digits, letters = (per_line(c[data]) for c in _COUNTED)
    out = np.stack(
        [
            np.ones(len(starts)),
            capitals / np.maximum(letters, 1),
            symbols / n / 2,
            shouts / n,
            points / n,
            digits / size,
            np.bincount(line, echo, len(starts)) / n,
            np.bincount(line, again, len(starts)) / n,
            same_line,
            size / n / 20,
            np.log1p(n_words) / 6,
            n_words == 0,
        ],
        axis=1,
    )
    return np.minimum(out, 1).astype(np.float32), ends - starts, first


def with_neighbours(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's measures beside those of the line before and after it; zeros at a text's ends."""
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([x, before, after], axis=1)


@dataclass
class LineField:
    """``weights`` of a line's measures for label good against bad, ``moves``
    between the labels of neighbouring lines, and the slope and offset that turn
    a document's mean into a probability."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def marginals(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and of each pair of labels with the line before it."""
        score = np.zeros((len(x), 2))
        score[:, 1] = x @ self.weights
        emit = np.exp(score - score.max(axis=1, keepdims=True))
        move = np.exp(self.moves - self.moves.max())
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        start, still = first[:-1][order], np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
        ahead, back = np.empty_like(emit), np.ones_like(emit)
        for t, k in enumerate(still):  # line t of the k texts that have one
            at = start[:k] + t
            a = emit[at] if not t else (ahead[at - 1] @ move) * emit[at]
            ahead[at] = a / a.sum(axis=1, keepdims=True)
        for t in range(len(still) - 1, 0, -1):
            at = start[: still[t]] + t
            b = (back[at] * emit[at]) @ move.T
            back[at - 1] = b / b.sum(axis=1, keepdims=True)
        both = ahead * back
        joint = np.zeros((len(x), 2, 2))
        joint[1:] = ahead[:-1, :, None] * move * (emit * back)[1:, None, :]
        joint[first[:-1]] = 0
        joint /= np.maximum(joint.sum(axis=(1, 2), keepdims=True), 1e-300)
        return both[:, 1] / both.sum(axis=1), joint

    def means(self, x: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
        good = self.marginals(x, first)[0]
        weight = lengths + 1.0
        return np.add.reduceat(good * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The quality of each text, 0 to 1; NULL counts as empty."""
        out = []
        with np.errstate(over="ignore"):
            for _, data, offsets in text_blocks(texts):
                x, lengths, first = line_measures(data, offsets)
                mean = self.means(with_neighbours(x, first), lengths, first)
                out.append(1 / (1 + np.exp(-np.clip(self.slope * mean + self.offset, -30, 30))))
        return np.concatenate(out) if out else np.empty(0)


def _fitted(x: np.ndarray, first: np.ndarray, labels: np.ndarray, field: LineField, steps: int) -> LineField:
    """Raise the likelihood of the lines' labels by gradient steps (Adam)."""
    inner = np.ones(len(x), bool)
    inner[first[:-1]] = False
    here = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[here - 1], labels[here]), 1)
    value = np.concatenate([field.weights, field.moves.ravel()])
    m, v = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        now = LineField(value[:-4], value[-4:].reshape(2, 2))
        good, joint = now.marginals(x, first)
        slope = np.concatenate([(labels - good) @ x, (seen - joint.sum(axis=0)).ravel()]) / len(x) - 1e-4 * value
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        value = value + 0.15 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return LineField(value[:-4], value[-4:].reshape(2, 2))


def fit_lines(x: np.ndarray, lengths: np.ndarray, first: np.ndarray, quality: np.ndarray) -> LineField:
    """Learn a field from the lines of labelled texts; without texts, one that scores a half."""
    field = LineField(np.zeros(3 * MEASURES), np.zeros((2, 2)), 0.0, 0.0)
    if not len(quality):
        return field
    x = with_neighbours(x, first)
    of_text = np.repeat(quality, np.diff(first))
    labels = of_text
    for _ in range(2):
        field = _fitted(x, first, labels, field, 100)
        good = field.marginals(x, first)[0]
        worst = np.repeat(np.minimum.reduceat(good, first[:-1]), np.diff(first))
        labels = np.where((of_text == 0) & (good > 0.5) & (good > worst), 1, of_text)
    mean = field.means(x, lengths, first)
    a, b = 1.0, 0.0
    for _ in range(50):  # Newton steps of a logistic regression on the mean
        p = 1 / (1 + np.exp(-np.clip(a * mean + b, -30, 30)))
        w = p * (1 - p) + 1e-6
        rise = np.array([((quality - p) * mean).sum() - 1e-2 * a, (quality - p).sum() - 1e-2 * b])
        bend = np.array([[(w * mean**2).sum() + 1e-2, (w * mean).sum()], [(w * mean).sum(), w.sum() + 1e-2]])
        a, b = np.array([a, b]) + np.clip(np.linalg.solve(bend, rise), -2, 2)
    field.slope, field.offset = float(a), float(b)
    return field


def learn(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit the field on labelled documents outside the held-out fold.

    The sample is the labelled documents with the smallest id hashes. Labels that
    are NULL, and repeated labels of one document, are passed over.
    """
    sample = (
        labels.select("doc_id", "quality")
        .filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id"), HELD_OUT_FOLDS))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(SAMPLE_DOCUMENTS)
    )
    few_lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n")) <= SAMPLE_LINES

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quality = batch.column("quality").to_numpy()
            with np.errstate(over="ignore"):
                for row, data, offsets in text_blocks(batch.column("text")):
                    x, lengths, first = line_measures(data, offsets)
                    cut = list(zip(first[:-1], first[1:]))
                    columns = [[quality[row + i] for i in range(len(cut))], [x[a:b].tobytes() for a, b in cut],
                               [lengths[a:b].tobytes() for a, b in cut]]
                    types = [pa.int32(), pa.binary(), pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, types)], ["quality", "measures", "lengths"]
                    )

    texts = docs.select("doc_id", "text").filter(few_lines).join(F.broadcast(sample), "doc_id")
    rows = (
        texts.select(F.col("quality").cast("int"), "text")
        .mapInArrow(measured, "quality int, measures binary, lengths binary")
        .orderBy("measures", "quality")  # the same sample gives the same field
        .limit(2 * SAMPLE_DOCUMENTS)
        .collect()
    )
    x = np.frombuffer(b"".join(r.measures for r in rows), np.float32).reshape(-1, MEASURES)
    lengths = np.frombuffer(b"".join(r.lengths for r in rows), np.int64)
    first = np.cumsum([0] + [len(r.lengths) // 8 for r in rows])
    return fit_lines(x, lengths, first, np.array([r.quality for r in rows], np.int64))


def with_score(docs: DataFrame, field: LineField, name: str = "score") -> DataFrame:
    """``docs`` with each text's quality in column ``name``."""
    score = F.arrow_udf(lambda texts: pa.array(field.scores(texts)), "double")
    return docs.withColumn(name, score(F.coalesce("text", F.lit(""))))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the field predicts to be good, with all their columns."""
    field = learn(docs, labels)
    return apart(docs, lambda rows: with_score(rows, field).filter(F.col("score") >= GOOD_FROM))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of ``documents``, learning from ``labels``.

    Returns doc_id, held_out (never learned from), score (0 to 1) and predicted.
    Empty and NULL texts are scored as one empty line.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_score(docs, learn(docs, table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id",
        in_fold(F.col("doc_id"), HELD_OUT_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
