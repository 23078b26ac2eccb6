"""A star load publishes only an audited copy; a failed audit publishes nothing."""

import pytest

from hirelens.plans import warehouse
from hirelens.plans.star import star_for


def test_failed_audit_keeps_previous_version(spark, sf001, scratch_dir):
    s = star_for(spark, sf001)
    root = f"{scratch_dir}/star"
    good = warehouse.publish_star(spark, s.postings, s.dim, s.bridge, root)
    orphan = spark.createDataFrame([(10**12, 1)], "job_id long, skill_id int")
    with pytest.raises(warehouse.IntegrityError):
        warehouse.publish_star(spark, s.postings, s.dim, s.bridge.unionByName(orphan), root)
    latest = warehouse.latest_star(spark, root)
    assert latest is not None and latest.version == good.version
    assert latest.bridge.count() == s.bridge.count()


def test_views_registered(spark, sf001):
    warehouse.load_star_schema(spark, sf001).collect()
    for name in ("fact_jobs", "dim_skills", "job_skills", *warehouse.VIEWS):
        assert spark.table(name).count() > 0
    salaries = {f.name: f.dataType.simpleString() for f in spark.table("fact_jobs").schema.fields}
    assert salaries["salary_avg"] == "decimal(18,3)" and salaries["date_posted"] == "date"


def test_extracts_read_back_equal(spark, sf001, scratch_dir):
    from compare import normalized

    from hirelens.operators import demand, fit, market
    from hirelens.operators import star as star_ops
    from hirelens.sources import storage, tables

    counts = {r["extract"]: r["row_count"] for r in warehouse.export_bi_tables(spark, sf001, out_dir=scratch_dir).collect()}
    s = star_for(spark, sf001)
    stats = demand.skill_stats(s.dim, s.bridge, s.postings)
    frames = {
        "fact_jobs": star_ops.enrich_postings(s.postings, s.bridge),
        "dim_skills": stats,
        "job_skills": s.bridge.select("job_id", "skill_id"),
        "summary_stats": market.summary_stats(s.postings),
        "skill_fit": fit.skill_fit(stats, tables.candidate_profiles(spark, sf001), 9001),
    }
    folder = storage.latest_published(spark, scratch_dir)
    assert folder is not None
    for name, df in frames.items():
        back = warehouse.read_extract(spark, f"{folder}/{name}", df)
        assert normalized(back.collect()) == normalized(df.collect())
        assert counts[name] == df.count()
