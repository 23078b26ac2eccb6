"""Streams equal their batch jobs across several batches, restarts and a
replayed batch."""

import os

import pyarrow.parquet as pq
import pytest
from compare import normalized

from hirelens.functions import rules as R
from hirelens.operators import clean
from hirelens.sources import feed as feed_ops
from hirelens.sources import tables
from hirelens.streaming.clean_stream import run_clean_stream
from hirelens.streaming.feed_stream import run_feed_stream


def _split(src: str, dest: str, parts: int) -> list[str]:
    """Write ``src`` as ``parts`` files in ``src_seq`` order, oldest first."""
    table = pq.read_table(src).sort_by("src_seq")
    step = -(-table.num_rows // parts)
    os.makedirs(dest)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _drop_last_commit(checkpoint: str) -> None:
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture()
def rules(spark, sf001):
    return R.load_rules(tables.match_rules(spark, sf001))


def test_clean_stream_restarts(spark, sf001, rules, scratch_dir):
    staging = os.path.join(scratch_dir, "staging")
    files = _split(tables.table_path(sf001, "raw_postings"), staging, 6)
    source = os.path.join(scratch_dir, "incoming")
    os.makedirs(source)
    out = os.path.join(scratch_dir, "out")
    for f in files[:2]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    run_clean_stream(spark, source, rules, out, max_files_per_trigger=1, compact_every=2)
    _drop_last_commit(os.path.join(out, "checkpoint"))
    for f in files[2:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    streamed = run_clean_stream(spark, source, rules, out, max_files_per_trigger=1, compact_every=2)
    expected = clean.clean_postings(tables.raw_postings(spark, sf001), rules)
    assert normalized(streamed.collect()) == normalized(expected.collect())


def test_feed_stream_restarts(spark, sf001, rules, scratch_dir):
    staging = os.path.join(scratch_dir, "staging")
    files = _split(tables.table_path(sf001, "feed_postings"), staging, 3)
    source = os.path.join(scratch_dir, "incoming")
    os.makedirs(source)
    out = os.path.join(scratch_dir, "out")
    side = tables.salary_records(spark, sf001)
    os.link(files[0], os.path.join(source, os.path.basename(files[0])))
    run_feed_stream(spark, source, side, rules, out, max_files_per_trigger=1)
    for f in files[1:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    _drop_last_commit(os.path.join(out, "checkpoint"))
    streamed = run_feed_stream(spark, source, side, rules, out, max_files_per_trigger=1)
    batch = feed_ops.ingest_sources(
        tables.feed_postings(spark, sf001), side, None, rules
    )
    assert normalized(streamed.collect()) == normalized(batch.collect())
