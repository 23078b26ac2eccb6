"""Sets of skills as bit vectors.

Each demanded skill has a place, the rarest first. A set is an array of longs with
``BITS`` places each, so that the skills two sets share are counted by a few machine
instructions, whatever the number of sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 63  # the sign bit stays free


@dataclass(frozen=True)
class SkillPlaces:
    """``skills``: (skill_name, place, job_count), one row per demanded skill, and
    how many there are."""

    skills: DataFrame
    size: int

    @property
    def words(self) -> int:
        return self.size // BITS + 1

    def sets(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """``(key, name)``: the demanded skills of all of a key's rows as one set.
        Keys without any are left out."""
        word, bit = F.floor(F.col("place") / BITS), (F.col("place") % BITS).cast("int")
        value = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        merged = [F.bit_or(F.when(word == w, value).otherwise(F.lit(0).cast("long"))).alias(f"w{w}") for w in range(self.words)]
        placed = rows.select(key, "skill_name").join(F.broadcast(self.skills.select("skill_name", "place")), "skill_name")
        return placed.groupBy(key).agg(*merged).select(key, F.array(*[f"w{w}" for w in range(self.words)]).alias(name))

    def none(self) -> Column:
        return F.array(*[F.lit(0).cast("long")] * self.words)

    def shared(self, a: Column, b: Column) -> Column:
        """How many skills two sets share."""
        return reduce(Column.__add__, [F.bit_count(a[w].bitwiseAND(b[w])) for w in range(self.words)]).cast("long")

    def count(self, a: Column) -> Column:
        return self.shared(a, a)

    def rarest_shared(self, a: Column, b: Column) -> Column:
        """The place of the rarest skill that both sets have; NULL if there is none."""
        found = F.lit(None).cast("int")
        for w in reversed(range(self.words)):
            both = a[w].bitwiseAND(b[w])
            # The lowest bit less one has as many bits as there are places below it.
            found = F.when(both != 0, F.bit_count(both.bitwiseAND(-both) - 1) + w * BITS).otherwise(found)
        return found

    def places(self, a: Column, without: Column | None = None) -> Column:
        """The places of a set's skills, rarest first, less those of ``without``."""

        def has(bits: Column, place: Column) -> Column:
            word = F.get(bits, F.floor(place / BITS).cast("int"))
            return F.call_function("shiftright", word, (place % BITS).cast("int")).bitwiseAND(F.lit(1).cast("long")) == 1

        every = F.sequence(F.lit(0), F.lit(self.size - 1)) if self.size else F.array().cast("array<int>")
        return F.filter(every, lambda p: has(a, p) if without is None else has(a, p) & ~has(without, p))


def skill_places(tags: DataFrame) -> SkillPlaces:
    """Place the skills that postings ask for. Reads their number, at most that of
    the dictionary's terms, which fixes the sets' width."""
    counts = tags.groupBy("skill_name").agg(F.count(F.lit(1)).alias("job_count")).collect()
    counts.sort(key=lambda r: (r["job_count"], r["skill_name"]))
    rows = [(r["skill_name"], place, r["job_count"]) for place, r in enumerate(counts)]
    return SkillPlaces(tags.sparkSession.createDataFrame(rows, "skill_name string, place int, job_count long"), len(rows))
