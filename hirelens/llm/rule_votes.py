"""Quality rules as weak supervision.

Each rule looks at measures of one text and votes good (1), bad (0) or abstains
(NULL). No single rule decides. Expectation-maximisation over the vote patterns
of the whole corpus estimates how often each rule is right about good and about
bad texts, without labels, and a text is kept when the posterior probability
that it is good is at least one half.

Everything is a DataFrame expression. The corpus is measured once; the fitting
passes read only the table of distinct vote patterns, which has at most
``3 ** len(RULES)`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.common import BLANKS, WORD_CHARACTER, let, saved, table, words

WINDOW = 8  # words in a window that counts as repeated when it occurs twice
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def repeated_window_words(hashes: Column, length: int = WINDOW) -> Column:
    """How many words lie in a window of ``length`` words that occurs at least
    twice in the text. ``hashes`` holds one 64-bit hash per word; ``length`` is a
    power of two."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def total(s: Column) -> Column:
            twins = F.filter(
                s,
                lambda w, k: F.coalesce(F.get(s, k - 1)["h"] == w["h"], F.lit(False))
                | F.coalesce(F.get(s, k + 1)["h"] == w["h"], F.lit(False)),
            )
            starts = F.array_sort(F.transform(twins, lambda w: w["i"]))
            # Each start adds the words that the window before it has not covered.
            return F.aggregate(
                starts,
                F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                lambda a, i: F.struct(
                    (a["n"] + i + length - F.greatest(a["end"], i)).alias("n"), (i + length).alias("end")
                ),
                lambda a: a["n"],
            )

        return let(placed, total)

    # The hash of 2, 4, 8 ... words from the hashes of its two halves.
    def joined(h: Column, by: int) -> Column:
        halves = lambda g: F.zip_with(g, F.slice(g, by + 1, F.size(g)), lambda a, b: F.xxhash64(a, b))
        return halves(h) if 2 * by == length else let(halves(h), lambda g: joined(g, 2 * by))

    some = let(
        F.slice(joined(hashes, 1), 1, F.size(hashes) - length + 1),
        lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0),
    )
    return F.when(F.size(hashes) >= length, some).otherwise(0)


def measures(text: Column) -> Column:
    """All measures of a text as one struct of longs; a NULL text measures as an empty one."""
    whole = F.coalesce(text, F.lit(""))

    def left(t: Column, dropped: str, as_text: bool = False) -> Column:
        """What is left of ``t`` without the matches of ``dropped``, or its length."""
        rest = F.regexp_replace(t, dropped, "")
        return rest if as_text else F.length(rest)

    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD_CHARACTER))

    def of_words(w: Column) -> Column:
        return let(
            F.transform(w, lambda x: F.xxhash64(x)),
            lambda h: F.struct(
                F.size(w).cast("long").alias("n_words"),
                repeated_window_words(h).cast("long").alias("n_repeat_words"),
                F.size(F.filter(h, lambda x, i: F.coalesce(F.get(h, i - 1) == x, F.lit(False))))
                .cast("long")
                .alias("n_echoes"),
            ),
        )

    return let(
        F.struct(
            let(words(text), of_words).alias("w"),
            let(
                lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))
            ).alias("lines"),
            left(whole, BLANKS).cast("long").alias("word_chars"),
            left(whole, r"[^A-Z#*$%&|<>!?.]+", as_text=True).alias("marks"),
        ),
        lambda m: F.struct(
            m["w"]["n_words"].alias("n_words"),
            m["word_chars"].alias("word_chars"),
            left(m["marks"], r"[^#*$%&|<>]+").cast("long").alias("n_symbols"),
            (m["lines"]["all"] - m["lines"]["distinct"]).cast("long").alias("n_dup_lines"),
            m["w"]["n_repeat_words"].alias("n_repeat_words"),
            m["lines"]["all"].cast("long").alias("n_lines"),
            m["w"]["n_echoes"].alias("n_echoes"),
            left(m["marks"], r"[^A-Z]+").cast("long").alias("n_capitals"),
            left(m["marks"], r"[^!?]+").cast("long").alias("n_shouts"),
            left(m["marks"], r"[^.]+").cast("long").alias("n_stops"),
        ),
    )


# A rule votes bad (0) on the one defect that it knows and abstains (NULL)
# otherwise, for a text without that defect can have another. The last one knows
# what plain prose looks like and can vote good (1).
RULES: dict[str, Callable[[Column], Column]] = {
    "symbols": lambda m: F.when(m["n_symbols"] > 0.1 * m["n_words"], 0),
    "repeats": lambda m: F.when(m["n_repeat_words"] > 0.2 * m["n_words"], 0),
    "echoes": lambda m: F.when(m["n_echoes"] > 0.15 * m["n_words"], 0),
    "capitals": lambda m: F.when(m["n_capitals"] > 0.25 * m["word_chars"], 0),
    "shouts": lambda m: F.when(m["n_shouts"] > 0.15 * m["n_words"], 0),
    "same_lines": lambda m: F.when((m["n_lines"] >= 3) & (m["n_dup_lines"] > 0.3 * m["n_lines"]), 0),
    "word_length": lambda m: F.when(~(m["word_chars"] / m["n_words"]).between(2.5, 14), 0),
    "prose": lambda m: F.when((m["n_words"] >= 60) & (m["n_stops"] == 0), 0).when(
        (m["n_stops"] > 0)
        & (m["n_symbols"] < 0.03 * m["n_words"])
        & (m["n_capitals"] < 0.12 * m["word_chars"])
        & (m["n_echoes"] < 0.05 * m["n_words"]),
        1,
    ),
}

# For filtering, length is one more vote: a short text can be clean.
FILTER_RULES = RULES | {"length": lambda m: F.when(m["n_words"] < MIN_WORDS, 0)}

# Before any text is seen: how often a rule votes (bad, good) on good and on bad texts.
FIRST_GUESS = {"good": (0.01, 0.3), "bad": (0.3, 0.05)}
GUESS_WEIGHT = 100  # texts that the first guess counts for


@dataclass(frozen=True)
class VoteModel:
    """``good[r]`` and ``bad[r]``: how often rule r votes (bad, good) on good and
    on bad texts; it abstains on the rest."""

    good_share: float
    good: dict[str, tuple[float, float]]
    bad: dict[str, tuple[float, float]]

    def posterior(self, votes: Column) -> Column:
        """Probability that a text with these votes (a struct) is good."""
        odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, (g0, g1) in self.good.items():
            b0, b1 = self.bad[rule]
            odds += (
                F.when(votes[rule] == 0, math.log(g0 / b0))
                .when(votes[rule] == 1, math.log(g1 / b1))
                .otherwise(math.log((1 - g0 - g1) / (1 - b0 - b1)))
            )
        return 1 / (1 + F.exp(-odds))


def votes(m: Column, rules: dict[str, Callable[[Column], Column]] = RULES) -> Column:
    """The votes of all rules as a struct; every rule abstains on a text without words."""
    return F.struct(*[F.when(m["n_words"] > 0, rule(m)).cast("tinyint").alias(name) for name, rule in rules.items()])


def fit_votes(voted: DataFrame, passes: int = 25) -> VoteModel:
    """Estimate the rules' accuracies from column ``votes`` of all texts.

    Starts from ``FIRST_GUESS``, which also counts as ``GUESS_WEIGHT`` texts of
    either class in every pass: it tells which of the two classes is the good one
    and keeps all shares above zero. An empty table gives the first guess.
    """
    rules = voted.schema["votes"].dataType.names
    patterns = saved(voted.groupBy("votes").agg(F.count("*").alias("n")), "vote_patterns")
    model = VoteModel(0.8, *(dict.fromkeys(rules, FIRST_GUESS[c]) for c in ("good", "bad")))
    for _ in range(passes):
        weighed = patterns.select("votes", "n", (F.col("n") * model.posterior(F.col("votes"))).alias("good"))
        weights = {"good": F.col("good"), "bad": F.col("n") - F.col("good")}
        sums = weighed.agg(
            *[F.coalesce(F.sum(w), F.lit(0.0)).alias(c) for c, w in weights.items()],
            *[
                F.coalesce(F.sum(F.when(F.col("votes")[r] == vote, w)), F.lit(0.0)).alias(f"{c}_{r}_{vote}")
                for c, w in weights.items()
                for r in rules
                for vote in (0, 1)
            ],
        ).first()
        shares = {
            c: {
                r: tuple(
                    (sums[f"{c}_{r}_{vote}"] + GUESS_WEIGHT * FIRST_GUESS[c][vote]) / (sums[c] + GUESS_WEIGHT)
                    for vote in (0, 1)
                )
                for r in rules
            }
            for c in weights
        }
        before = model.good_share
        model = VoteModel((sums["good"] + 8) / (sums["good"] + sums["bad"] + 10), shares["good"], shares["bad"])
        if abs(model.good_share - before) < 1e-5:
            break
    return model


def base_failed(m: Column) -> Column:
    """Texts under 20 words, or with over 30 % of their words in repeated windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def measured(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Stored table of ``key``, measures ``m`` and ``votes``, one row per document."""
    narrow = docs.select(F.col(key), measures(F.col("text")).alias("m"))
    return saved(narrow, "text_measures").withColumn("votes", votes(F.col("m")))


def judge(docs: DataFrame) -> DataFrame:
    """Measures, posterior and verdict of every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and posterior. Repeated rows are judged one by one; rows
    with a NULL id keep it; NULL and empty texts fail for want of words.
    """
    rows = measured(docs)
    model = fit_votes(rows)
    m, posterior = F.col("m"), model.posterior(F.col("votes"))
    return rows.select(
        "doc_id",
        *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(m).alias("base_failed"),
        (~base_failed(m) & (posterior >= 0.5)).alias("kept"),
        posterior.alias("posterior"),
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents with words that are good by the votes of ``FILTER_RULES``,
    with all their columns. Neither length nor repeats reject a text alone. Texts
    are measured again in the filter, so that they are never shuffled."""
    model = fit_votes(measured(docs).withColumn("votes", votes(F.col("m"), FILTER_RULES)))
    kept = let(
        measures(F.col("text")),
        lambda m: (m["n_words"] > 0) & let(votes(m, FILTER_RULES), lambda v: model.posterior(v) >= 0.5),
    )
    return docs.filter(kept)


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of ``documents``."""
    return judge(table(spark, data_dir, "documents"))
