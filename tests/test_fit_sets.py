"""Profiles, postings and skills as sets, against plain Python sets."""

import random
from collections import Counter

import pytest

from hirelens.operators import fit, job_matches, skill_sets

SKILLS = [f"skill{i:03d}" for i in range(150)]  # more than two words of a bit vector hold


@pytest.fixture(scope="module")
def sets():
    """Made-up profiles and postings; some skills are asked for far more often."""
    rng = random.Random(11)
    draw = lambda most: {SKILLS[min(149, int(rng.expovariate(0.08)))] for _ in range(rng.randint(0, most))}
    jobs = {i: draw(9) for i in range(1, 500)}
    jobs |= {i: jobs[3] | {"skill000"} for i in range(500, 530)}  # many alike
    held = {i: draw(25) for i in range(60)}
    held[60] = held[5]
    held[61] = {"SKILL000", "unknown"}
    return held, jobs


@pytest.fixture(scope="module")
def tables(spark, sets):
    held, jobs = sets
    profiles = [(p, s) for p, skills in held.items() for s in skills or [None]]
    profiles += profiles[:30]
    postings = [(j, "Other", f"title {j}", None) for j in jobs]
    tags = [(j, s) for j, skills in jobs.items() for s in skills]
    return (
        spark.createDataFrame(profiles, "profile_id long, skill_name string"),
        spark.createDataFrame(postings, "job_id long, job_category string, job_title string, company string"),
        spark.createDataFrame(tags, "job_id long, skill_name string"),
    )


def qualifies(job, held, threshold=0.4):
    return not job or len(job & held) / len(job) >= threshold


def test_qualification(tables, sets):
    held, jobs = sets
    out = {(r.profile_id, r.job_id): tuple(r)[2:] for r in fit.posting_qualification(*tables).collect()}
    assert out == {(p, j): (len(b), len(a & b), qualifies(b, a)) for p, a in held.items() for j, b in jobs.items()}
    counts = {r.profile_id: (r.total, r.qualifies) for r in fit.qualification_by_category(*tables).collect()}
    assert counts == {p: (len(jobs), sum(qualifies(b, a) for b in jobs.values())) for p, a in held.items()}


@pytest.mark.parametrize("threshold", [0.4, 0.75])
def test_next_skill_equals_trying_every_skill(tables, sets, threshold):
    held, jobs = sets
    asked = Counter(s for b in jobs.values() for s in b)
    expected = {}
    for p, a in held.items():
        gain = lambda s: sum(qualifies(b, a | {s}, threshold) and not qualifies(b, a, threshold) for b in jobs.values())
        order = sorted((-gain(s), -asked[s], s) for s in asked if s not in a)
        expected |= {(p, s): (rank, -n, -count) for rank, (n, count, s) in enumerate(order, 1)}
    out = fit.next_skill_to_learn(*tables, threshold=threshold).collect()
    assert {(r.profile_id, r.skill_name): (r["rank"], r.new_postings, r.job_count) for r in out} == expected


@pytest.mark.parametrize("k, threshold", [(10, 0.4), (3, 0.8), (40, 0.05)])
def test_best_postings_equal_a_full_search(tables, sets, k, threshold):
    held, jobs = sets
    expected = {}
    for p, a in held.items():
        found = [(-len(a & b) / len(b), -len(a & b), j) for j, b in jobs.items() if a & b and qualifies(b, a, threshold)]
        expected |= {(p, rank): (j, len(jobs[j]), -n) for rank, (_, n, j) in enumerate(sorted(found)[:k], 1)}
    out = job_matches.best_postings(*tables, k=k, threshold=threshold).collect()
    assert {(r.profile_id, r["rank"]): (r.job_id, r.required_skills, r.matched_skills) for r in out} == expected
    assert all(r.job_title == f"title {r.job_id}" for r in out)


def test_without_skills_or_profiles(tables):
    profiles, postings, tags = tables
    none = tags.where("false")
    assert fit.posting_qualification(profiles, postings, none).where("not qualifies or required_skills > 0").count() == 0
    assert fit.next_skill_to_learn(profiles, postings, none).count() == 0
    assert job_matches.best_postings(profiles, postings, none).count() == 0
    assert job_matches.best_postings(profiles.where("false"), postings, tags).count() == 0


def test_places(spark, tables):
    places = skill_sets.skill_places(tables[2])
    rows = places.sets(tables[2], "job_id", "asked").select("job_id", places.places("asked").alias("p")).collect()
    names = {r.place: r.skill_name for r in places.skills.collect()}
    asked = {r.job_id: {names[p] for p in r.p} for r in rows}
    assert asked == {k: {r.skill_name for r in v} for k, v in _grouped(tables[2].collect()).items()}


def _grouped(rows):
    out = {}
    for r in rows:
        out.setdefault(r.job_id, []).append(r)
    return out
