"""Gap-free numbering does not depend on partitioning or number of buckets."""

from hypothesis import given, settings
from hypothesis import strategies as st

from hirelens.functions.ids import number_rows


@settings(max_examples=15, deadline=None)
@given(
    keys=st.lists(st.integers(min_value=-(2**62), max_value=2**62), min_size=0, max_size=60, unique=True),
    buckets=st.sampled_from([1, 2, 7, 1024]),
    parts=st.integers(min_value=1, max_value=5),
)
def test_number_rows_is_rank(spark, keys, buckets, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = {r["k"]: r["n"] for r in number_rows(df, "k", "n", buckets).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_sample_equals_top_n_by_hash(spark):
    from pyspark.sql import functions as F

    from hirelens.functions.sampling import hash_rank_key, sample_exact

    df = spark.range(5000).withColumnRenamed("id", "job_id")
    for n in (0, 1, 777, 4999, 5000, 6000):
        direct = {r["job_id"] for r in df.orderBy(hash_rank_key(42, [F.col("job_id")]), "job_id").limit(n).collect()}
        bucketed = {r["job_id"] for r in sample_exact(df, n, 42, ["job_id"]).collect()}
        assert direct == bucketed and len(direct) == min(n, 5000)
