"""Search for secrets such as passwords, tokens and access keys in texts.

Three patterns find secrets that are named or have a known form. A small
convolutional network over characters looks for those that the patterns miss. It
judges every candidate, a run of ``SHORTEST`` or more characters that secrets
consist of, from the whole run and the characters around it.

The network learns from labelled findings. Where there are none, ``label`` takes
what the patterns find as secrets and all other candidates as harmless. Each secret
is then learned from a second time, with its name cut away and its value written in
another alphabet, and each harmless candidate again in capitals and as one repeated
character, so that the network goes by how random a value looks.

All findings take part. Most train the network: each task improves it on its share
of them, and the mean of what the tasks arrive at is where the next round starts.
Some only calibrate the network's scores to probabilities, and others set the
threshold: the highest at which ``RECALL`` of their secrets are found.
"""

from __future__ import annotations

import base64
import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.quantiles import exact_quantiles
from hirelens.llm.common import saved, table

SHORTEST = 16
BEFORE, AFTER = 24, 8
RECALL = 0.99
ROUNDS, STEPS = 5, 100  # steps of a round, at least
TASK = 1 << 21  # characters of findings that one task learns from, about
LEAST = 500  # findings of each kind that a task learns from, or all if there are fewer

WIDTH, FILTERS = 5, 12
_END = 129  # the character beyond a text's ends; 128 stands for all that are not ASCII
_CHARACTERS = 130
_CHARACTERS_AT_ONCE = 1 << 18

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{{{SHORTEST},}}")

_ALPHABET = string.ascii_letters + string.digits + "+/_.=-"

KINDS = ["assign", "access", "hex", "learned"]
FINDINGS = "array<struct<kind: string, start: int, end: int>>"
LABELLED = "before string, value string, after string, secret boolean"


def pattern_findings(text: str) -> list[tuple[int, int, str, int]]:
    """What the patterns find: start, end, kind, and where the value starts."""
    found = [(m.start(), m.end(), "assign", m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [(m.start(), m.end(), "access", m.start()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), m.end(), "hex", m.start()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


def other_candidates(text: str, found: list[tuple[int, int, str, int]]) -> list[tuple[int, int]]:
    """Candidates that share no character with what the patterns found."""
    out, k = [], 0
    ends = np.maximum.accumulate([end for _, end, _, _ in found]) if found else []
    for m in _CANDIDATE.finditer(text):
        while k < len(found) and ends[k] <= m.start():
            k += 1
        if k == len(found) or found[k][0] >= m.end():
            out.append((m.start(), m.end()))
    return out


@dataclass
class Snippets:
    """Candidates with their surroundings, one after another in ``codes``. Three
    parts of each begin at ``starts``: before, the candidate itself, and after."""

    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, parts: list[tuple[str, str, str]]) -> Snippets:
        gap = chr(_END)
        whole = "".join(f"{before[-BEFORE:]:{gap}>{BEFORE}}{value}{after[:AFTER]:{gap}<{AFTER}}" for before, value, after in parts)
        codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.array([[BEFORE, len(value), AFTER] for _, value, _ in parts]).ravel()
        return cls(np.where(codes == _END, _END, np.minimum(codes, 128)).astype(np.int64), np.cumsum(sizes) - sizes)

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.codes))


@dataclass
class SecretModel:
    """``filters``: by place in the filter's width, character and filter. ``out``:
    weights of each part's mean responses, last the offset. ``slope`` and ``offset``
    turn a score into a probability; from ``threshold`` on it is a secret."""

    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = np.inf

    def responses(self, snippets: Snippets) -> np.ndarray:
        """Of each character, what every filter centred on it answers."""
        padded = np.pad(snippets.codes, WIDTH // 2, constant_values=_END)
        total = self.bias + sum(self.filters[k][padded[k : k + len(snippets.codes)]] for k in range(WIDTH))
        return np.maximum(total, 0)

    def pooled(self, responses: np.ndarray, snippets: Snippets) -> np.ndarray:
        means = np.add.reduceat(responses, snippets.starts) / snippets.sizes()[:, None]
        return means.reshape(-1, 3 * FILTERS)

    def scores(self, snippets: Snippets) -> np.ndarray:
        return self.pooled(self.responses(snippets), snippets) @ self.out[:-1] + self.out[-1]

    def probabilities(self, parts: list[tuple[str, str, str]]) -> np.ndarray:
        """How likely each candidate, given as (before, value, after), is a secret."""
        return _chance(self.levels(parts))

    def levels(self, parts: list[tuple[str, str, str]]) -> np.ndarray:
        """The calibrated scores of candidates, from which their probabilities follow."""
        scores = [self.scores(Snippets.of(parts[a:b])) for a, b in _cuts(parts)]
        return self.slope * np.concatenate([np.empty(0), *scores]) + self.offset

    def findings(self, texts: list[str]) -> list[list[dict]]:
        """All secrets of each text, by start and kind; ends are exclusive."""
        found = [[{"kind": kind, "start": a, "end": b} for a, b, kind, _ in pattern_findings(text)] for text in texts]
        if self.threshold > 1:
            return found
        places = [
            (i, a, b) for i, text in enumerate(texts) for a, b in other_candidates(text, [(f["start"], f["end"], "", 0) for f in found[i]])
        ]
        chances = self.probabilities([(texts[i][max(0, a - BEFORE) : a], texts[i][a:b], texts[i][b : b + AFTER]) for i, a, b in places])
        for at in np.flatnonzero(chances >= self.threshold):
            i, a, b = places[at]
            found[i].append({"kind": "learned", "start": a, "end": b})
        return [sorted(each, key=lambda f: (f["start"], KINDS.index(f["kind"]))) for each in found]


def _cuts(parts: list[tuple[str, str, str]]) -> Iterator[tuple[int, int]]:
    """Ranges of candidates that are worked on at once, by their characters."""
    row = 0
    while row < len(parts):
        size, last = 0, row
        while last < len(parts) and (last == row or size + len(parts[last][1]) < _CHARACTERS_AT_ONCE):
            size += len(parts[last][1])
            last += 1
        yield row, last
        row = last


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _untrained() -> list[np.ndarray]:
    rng = np.random.default_rng(7)
    values = [rng.normal(0, 0.3, shape) for shape in [(WIDTH, _CHARACTERS, FILTERS), (FILTERS,), (3 * FILTERS + 1,)]]
    values[0][:] = values[0].mean(axis=1, keepdims=True)  # characters never seen stay neutral
    return values


def _rises(values: list[np.ndarray], parts: list[tuple[str, str, str]], secret: np.ndarray) -> list[np.ndarray]:
    """How the likelihood of the labels rises with each weight, summed over the findings."""
    snippets, model = Snippets.of(parts), SecretModel(*values)
    responses = model.responses(snippets)
    pooled = model.pooled(responses, snippets)
    miss = secret - _chance(pooled @ values[2][:-1] + values[2][-1])
    back = (miss[:, None] * values[2][:-1]).reshape(-1, FILTERS) / snippets.sizes()[:, None]
    back = np.ascontiguousarray((np.repeat(back, snippets.sizes(), axis=0) * (responses > 0)).T)
    padded = np.pad(snippets.codes, WIDTH // 2, constant_values=_END)
    by_character = [[np.bincount(padded[k : k + len(b)], b, _CHARACTERS) for b in back] for k in range(WIDTH)]
    return [np.array(by_character).transpose(0, 2, 1), back.sum(axis=1), np.append(miss @ pooled, miss.sum())]


def _trained(
    values: list[np.ndarray], parts: list[tuple[str, str, str]], secret: np.ndarray, steps: int, batch: int = 256
) -> list[np.ndarray]:
    """Improve the network by small steps (Adam) on batches that hold as many secrets
    as others: ``steps`` of them, or more until each finding had its turn."""
    rng, half = np.random.default_rng(7), batch // 2
    values = [value.copy() for value in values]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    groups = [np.flatnonzero(secret), np.flatnonzero(~secret)]
    steps = max(steps, *(-(-len(group) // half) for group in groups))
    turns = [np.concatenate([rng.permutation(g) for _ in range(-(-steps * half // len(g)))]) for g in groups]
    for step in range(1, steps + 1):
        chosen = np.concatenate([turn[(step - 1) * half : step * half] for turn in turns])
        now = [parts[i] for i in chosen]
        sums = [_rises(values, now[a:b], secret[chosen[a:b]]) for a, b in _cuts(now)]
        for value, mean, square, *rises in zip(values, means, squares, *sums):
            rise = sum(rises) / len(chosen) - 1e-4 * value
            mean += 0.1 * (rise - mean)
            square += 0.01 * (rise**2 - square)
            value += 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return values


def _calibrated(sums: Callable[[float, float], np.ndarray]) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities, by Newton's method on ``_bends``."""
    line = np.array([1.0, 0.0])
    for _ in range(100):
        ss, s, one, *rise = sums(*line)
        move = np.clip(np.linalg.solve(np.array([[ss + 1e-3, s], [s, one + 1e-3]]), rise), -1, 1)
        line += move
        if np.abs(move).max() < 1e-6:
            break
    return float(line[0]), float(line[1])


def _bends(score: np.ndarray, secret: np.ndarray, counts: tuple[int, int], slope: float, offset: float) -> np.ndarray:
    """What scores add to the likelihood's second and first derivatives. ``counts``: of all secrets and others."""
    # Aims just short of 0 and 1 keep the slope finite where the scores part the two kinds.
    aim = np.where(secret, (counts[0] + 1) / (counts[0] + 2), 1 / (counts[1] + 2))
    p = _chance(slope * score + offset)
    w = p * (1 - p) + 1e-6
    return np.array([(w * score**2).sum(), (w * score).sum(), w.sum(), ((aim - p) * score).sum(), (aim - p).sum()])


def _finds_nothing() -> SecretModel:
    return SecretModel(np.zeros((WIDTH, _CHARACTERS, FILTERS)), np.zeros(FILTERS), np.zeros(3 * FILTERS + 1))


def fit_secrets(parts: list[tuple[str, str, str]], secret: np.ndarray) -> SecretModel:
    """Learn from a short list of labelled candidates, given as (before, value, after).
    With none of either kind in any of the three shares, the model finds nothing."""
    share = np.array([hashlib.sha256(value.encode("utf-8", "surrogatepass")).digest()[0] % 10 for _, value, _ in parts], int)
    shares = [np.flatnonzero(share < 6), np.flatnonzero((share == 6) | (share == 7)), np.flatnonzero(share > 7)]
    if not all(len(set(secret[rows])) == 2 for rows in shares):
        return _finds_nothing()
    model = SecretModel(*_trained(_untrained(), [parts[i] for i in shares[0]], secret[shares[0]], ROUNDS * STEPS))
    score, truth = model.levels([parts[i] for i in shares[1]]), secret[shares[1]]
    counts = (truth.sum(), (~truth).sum())
    model.slope, model.offset = _calibrated(lambda slope, offset: _bends(score, truth, counts, slope, offset))
    falling = np.sort(model.probabilities([parts[i] for i in shares[2] if secret[i]]))[::-1]
    model.threshold = float(falling[int(np.ceil(RECALL * len(falling))) - 1])
    return model


def _rewritten(value: str) -> str:
    """An equally random value in another common alphabet."""
    digest = hashlib.sha256(value.encode("utf-8", "surrogatepass")).digest()
    size = 10 + digest[0] % 20
    forms = [
        lambda d: d.hex(),
        lambda d: d.hex().upper(),
        lambda d: base64.b64encode(d).decode(),
        lambda d: base64.urlsafe_b64encode(d).decode().rstrip("="),
    ]
    return forms[digest[1] % len(forms)](digest[2 : 2 + size])


def _repeated(value: str) -> str:
    """One character, chosen by the value, as often as the value has characters."""
    return _ALPHABET[zlib.crc32(value.encode()) % len(_ALPHABET)] * len(value)


def label(docs: DataFrame, text: str = "text") -> DataFrame:
    """Labelled candidates of all texts (before, value, after, secret), by the patterns."""

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(0):
                text = value.as_py()
                found, last = pattern_findings(text), 0
                for start, end, _, at in found:
                    rows.append((text[max(0, at - BEFORE) : at], text[at:end], text[end : end + AFTER], True))
                    if start >= last:  # no other finding names this one
                        after = text[end : end + AFTER + 1].lstrip("\"'")[:AFTER]
                        rows.append((text[max(0, start - BEFORE) : start], _rewritten(text[at:end]), after, True))
                    last = max(last, end)
                for start, end in other_candidates(text, found):
                    snippet = (text[max(0, start - BEFORE) : start], text[start:end], text[end : end + AFTER])
                    rows.append((*snippet, False))
                    rows.append((*(part.upper() for part in snippet), False))
                    rows.append((snippet[0], _repeated(snippet[1]), snippet[2], False))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = [pa.string()] * 3 + [pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["before", "value", "after", "secret"])

    return docs.select(F.coalesce(text, F.lit(""))).mapInArrow(labelled, LABELLED)


def _findings_of(table: pa.Table | pa.RecordBatch) -> tuple[list[tuple[str, str, str]], np.ndarray]:
    parts = list(zip(*(table.column(c).to_pylist() for c in ("before", "value", "after"))))
    return parts, np.array(table.column("secret").to_pylist(), bool)


def _round(rows: DataFrame, values: list[np.ndarray]) -> list[np.ndarray]:
    """The mean of the weights that the tasks reach, each from ``values`` on its findings."""

    def improve(group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in ("value", "before", "after", "secret")])
        flat = np.concatenate([v.ravel() for v in _trained(values, *_findings_of(group), STEPS)])
        # Whole numbers add up to the same sum in any order.
        return pa.table({"place": pa.array(range(len(flat)), pa.int32()), "weight": np.rint(flat * 2**32).astype(np.int64)})

    reached = rows.groupBy("task").applyInArrow(improve, "place int, weight long")
    means = reached.groupBy("place").agg(F.sum("weight").alias("total"), F.count("*").alias("n")).orderBy("place").collect()
    flat = np.array([r.total / r.n / 2**32 for r in means])
    return [part.reshape(v.shape) for part, v in zip(np.split(flat, np.cumsum([v.size for v in values])[:-1]), values)]


def learn(findings: DataFrame) -> SecretModel:
    """Fit the network to all labelled findings (before, value, after, secret).

    Repeated findings count once, those with a NULL or without a value not at all.
    With none of either kind in any of the three shares, the model finds nothing.
    """
    share = F.conv(F.left(F.sha2("value", 256), F.lit(2)), 16, 10).cast("int") % 10
    distinct = findings.select("before", "value", "after", "secret").dropna().filter("value <> ''").distinct()
    rows = saved(distinct.withColumn("share", F.when(share < 6, 0).when(share < 8, 1).otherwise(2)), "labelled_findings")
    sizes = rows.groupBy("share", "secret").agg(F.count("*").alias("n"), F.sum(F.length("value") + BEFORE + AFTER).alias("size"))
    sizes = {(r.share, r.secret): r for r in sizes.collect()}
    if len(sizes) < 6:
        return _finds_nothing()

    tasks = -(-(sizes[0, True].size + sizes[0, False].size) // TASK)
    # Each finding goes to one task; those of a rare kind to several, so that no task lacks the kind.
    copies = F.when(F.col("secret"), min(tasks, -(-tasks * LEAST // sizes[0, True].n))).otherwise(
        min(tasks, -(-tasks * LEAST // sizes[0, False].n))
    )
    first = F.pmod(F.xxhash64("before", "value", "after"), F.lit(tasks))
    dealt = F.explode(F.transform(F.sequence(F.lit(0), copies - 1), lambda k: (first + k) % tasks))
    training = rows.filter("share = 0").withColumn("task", dealt)
    values = _untrained()
    for _ in range(ROUNDS):
        values = _round(training, values)
    model = SecretModel(*values)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, _ = _findings_of(batch)
            yield pa.RecordBatch.from_arrays([pa.array(model.levels(parts)), batch.column("secret"), batch.column("share")], ["score", "secret", "share"])

    scores = saved(rows.filter("share > 0").mapInArrow(scored, "score double, secret boolean, share int"), "finding_scores")
    counts = (sizes[1, True].n, sizes[1, False].n)

    def sums(slope: float, offset: float) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                score, secret = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("score", "secret"))
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in _bends(score, secret, counts, slope, offset)], list("abcde"))

        added = scores.filter("share = 1").mapInArrow(add, ", ".join(f"{c} double" for c in "abcde"))
        return np.array(added.agg(*[F.sum(c) for c in "abcde"]).first())

    slope, offset = _calibrated(sums)
    n = sizes[2, True].n
    level = scores.filter("share = 2 and secret").select((F.col("score") * slope + offset).alias("level"))
    rank = n - int(np.ceil(RECALL * n))  # from below
    model.slope, model.offset = slope, offset
    model.threshold = float(_chance(exact_quantiles(level, [], "level", [rank / max(1, n - 1)]).first()["q0"]))
    return model


def with_findings(docs: DataFrame, model: SecretModel, text: str = "text") -> DataFrame:
    """Find the secrets of every whole text.

    Each row of ``docs`` is kept whole in the struct column ``row``, beside
    ``findings``: kind, start and exclusive end in characters, by start and kind.
    NULL and empty texts have none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(texts: pa.Array) -> pa.Array:
        cuts = range(0, len(texts), 500)
        return pa.array([found for cut in cuts for found in model.findings(texts[cut : cut + 500].to_pylist())], kind)

    return docs.select(F.struct("*").alias("row"), F.arrow_udf(find, FINDINGS)(F.coalesce(text, F.lit(""))).alias("findings"))


def _spans(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document of ``documents``: how many each pattern finds, a
    digest of those, and all spans as kind:start:end."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_findings(docs, learn(label(docs)))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    return found.select(
        "row.doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_spans(F.filter("findings", lambda f: f["kind"] != "learned")), 256).alias("base_sha256"),
        _spans(F.col("findings")).alias("spans"),
    )
