"""Streaming jobs: resuming from the checkpoint, late and repeated rows, and equality with the
batch result."""

import os
import shutil

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyspark.plans import clickstream
from tallyspark.streaming import balances, visits
from tests.oracle import assert_same, duck


def _split_into_arrivals(src_dir, dst_dir, table, first_share=0.6):
    """Copy ``table`` into two arrival files: an early part, then the rest shuffled together with
    repeats of some early rows (late and repeated arrivals)."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    n = data.num_rows
    cut = int(n * first_share)
    folder = os.path.join(dst_dir, f"{table}.parquet")
    os.makedirs(folder)
    early = data.slice(0, cut)
    late = data.slice(cut).to_pandas().sample(frac=1.0, random_state=7)
    repeats = early.slice(0, max(1, cut // 20)).to_pandas()
    rest = pa.Table.from_pandas(pd.concat([late, repeats]), schema=data.schema, preserve_index=False)
    return folder, early, rest


@pytest.fixture()
def arrivals(tmp_path, sf001):
    for name in ["users", "page_hierarchy", "campaigns"]:
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return tmp_path


def test_visit_stream_resumes_and_matches_batch(spark, arrivals, sf001):
    folder, early, rest = _split_into_arrivals(sf001, str(arrivals), "page_events")
    pq.write_table(early, os.path.join(folder, "part-0.parquet"))
    first = visits.visit_summary_stream_job(spark, str(arrivals))
    assert first.count() > 0
    pq.write_table(rest, os.path.join(folder, "part-1.parquet"))
    final = visits.visit_summary_stream_job(spark, str(arrivals))
    assert assert_same(final, duck(sf001), clickstream.VISIT_SUMMARY_SQL) > 0
    again = visits.visit_summary_stream_job(spark, str(arrivals))
    assert again.count() == final.count()


@pytest.mark.parametrize("compact_every", [None, 1])
def test_balance_stream_resumes_and_matches_batch(spark, tmp_path, sf001, compact_every):
    data = pq.read_table(os.path.join(sf001, "customer_transactions.parquet"))
    folder = tmp_path / "customer_transactions.parquet"
    os.makedirs(folder)
    half = data.num_rows // 2
    pq.write_table(data.slice(half), folder / "part-0.parquet")
    balances.running_balance_stream_job(spark, str(tmp_path), max_files=1, compact_every=compact_every)
    pq.write_table(data.slice(0, half), folder / "part-1.parquet")
    final = balances.running_balance_stream_job(spark, str(tmp_path), max_files=1, compact_every=compact_every)
    assert assert_same(final, duck(sf001), balances.RUNNING_BALANCE_STREAM_SQL) > 0
