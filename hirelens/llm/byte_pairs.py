"""Byte-level BPE encoding and decoding in linear time.

Merging pairs by rank, again and again, costs more the longer a piece is. This
encoder looks up the longest vocabulary token at every byte with an Aho-Corasick
automaton and walks left to right. A token is taken only if it can stand next to
the one before it: merging the bytes of both by rank must leave them as they are.
If no token fits, the walk steps back. The result equals that of the merges.

The automaton works on strings, so bytes are mapped to the characters of Latin-1.
"""

from __future__ import annotations

import base64
import hashlib
import os

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.common import table

VOCABULARY = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the vocabulary; pieces are encoded one by one.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 400_000  # pieces, and pairs of tokens, that a worker keeps results of


class Encoder:
    """Encodes by ``ranks``, the bytes of every token with their ids in merge order."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        self.split = split
        self.token = {i: t for t, i in ranks.items()}
        self.ids = {t.decode("latin-1"): i for t, i in ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for text, i in sorted(self.ids.items(), key=lambda x: x[1]):
            for cut in range(1, len(text)):
                a, b = self.ids.get(text[:cut], i), self.ids.get(text[cut:], i)
                if a < i and b < i and self._apart(a, b):
                    self.halves[i], self.merged[a, b] = (a, b), i
                    break
        self._start()

    def _start(self) -> None:
        self.find = regex.compile(self.split).findall
        self.longest = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.longest.add_word(text, (i, len(text)))
        self.longest.make_automaton()
        self.shorter: dict[int, int | None] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, str] = {}

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("split", "token", "ids", "halves", "merged")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at one end of a token while it is being merged, each with
        the id of the merge that takes it up; the token itself stays."""
        out, until = [(token, float("inf"))], token
        while token in self.halves:
            token = self.halves[token][side]
            out.append((token, until))
            until = token
        return out

    def _apart(self, a: int, b: int) -> bool:
        """Whether no merge across the border of ``a`` and ``b`` comes before the
        merges that make them. Of equal merges, the left one comes first."""
        right = self._edge(b, 0)
        for x, x_until in self._edge(a, 1):
            for y, y_until in right:
                m = self.merged.get((x, y))
                if m is not None and m < x_until and m <= y_until:
                    return False
        return True

    def _fits(self, a: int, b: int) -> bool:
        known = self.pairs.get((a, b))
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.pairs[a, b] = self._apart(a, b)
        return known

    def _next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        if token not in self.shorter:
            text = self.token[token].decode("latin-1")
            self.shorter[token] = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), None)
        return self.shorter[token]

    def encode_piece(self, piece: bytes) -> list[int]:
        text = piece.decode("latin-1")
        if text in self.ids:
            return [self.ids[text]]
        at: list[int | None] = [None] * len(text)
        for end, (token, size) in self.longest.iter(text):
            at[end - size + 1] = token  # later matches from one place are longer
        out: list[int] = []
        dead = bytearray(len(text) + 1)  # places from which the rest can't be encoded
        place, token = 0, at[0]
        while place < len(text):
            while token is not None:
                end = place + len(self.token[token])
                if not dead[end] and (not out or self._fits(out[-1], token)):
                    break
                token = self._next_shorter(token)
            if token is None:
                dead[place] = 1
                token = out.pop()
                place -= len(self.token[token])
            else:
                out.append(token)
                place = end
                token = at[place] if place < len(text) else None
        return out

    def encode_text(self, text: str) -> str:
        """The ids of a text in decimal, joined by blanks."""
        out = []
        for piece in self.find(text):
            ids = self.pieces.get(piece)
            if ids is None:
                if len(self.pieces) >= REMEMBERED:
                    self.pieces.clear()
                ids = self.pieces[piece] = " ".join(map(str, self.encode_piece(piece.encode())))
            out.append(ids)
        return " ".join(out)

    def encode(self, text: str) -> list[int]:
        return list(map(int, self.encode_text(text).split()))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a vocabulary: a line for each token, its bytes in base64 and its id.
    Any store that Spark reads will do."""
    url = path if "://" in path else f"file://{os.path.abspath(path)}"
    lines = (r.value.split() for r in spark.read.text(url).collect() if r.value.strip())
    return {base64.b64decode(token): int(i) for token, i in lines}


def encoded(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with the token ids of ``text`` in column ``ids``; none for NULL and empty texts."""
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(ranks))

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array([encoder.value.encode(t or "") for t in texts.to_pylist()], pa.list_(pa.int32()))

    return docs.withColumn("ids", ids("text"))


def digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode each text and decode its ids again. Returns doc_id, n_tokens, the
    SHA-256 of the ids in decimal joined by blanks, and that of the decoded bytes."""
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(ranks))

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digest(texts: pa.Array) -> pa.Array:
        e = encoder.value
        name = {str(i): t for i, t in e.token.items()}.__getitem__
        rows = []
        for text in texts:
            joined = e.encode_text(text.as_py() or "")
            ids = joined.split()
            rows.append((len(ids), hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256(b"".join(map(name, ids))).hexdigest()))
        columns = zip(*rows) if rows else ([], [], [])
        kinds = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all ``documents`` with the vocabulary in ``tokenizer_dir``, by
    default the folder that the environment variable TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return digests(table(spark, data_dir, "documents"), read_ranks(spark, f"{folder}/{VOCABULARY}"))
