import math

import pandas as pd
import pytest

from hangar.plans import flights as flight_jobs
from hangar.plans import records, streams
from hangar.sources import tables as src
from hangar.sources import stage as stage_ops


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def pdf(root):
    return pd.read_parquet(f"{root}/flights.parquet")


def test_quantiles_within_rank_error(spark, root, pdf):
    known = pdf[pdf.arr_delay.notna()]
    for r in flight_jobs.approx_delay_quantiles(spark, root).collect():
        vals = sorted(known[(known.year == r.year) & (known.quarter == r.quarter)].arr_delay)
        n = len(vals)
        assert r.flights_cnt == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_distinct_tails_within_five_percent(spark, root, pdf):
    d = pdf.assign(y=pd.to_datetime(pdf.fl_date).dt.year)
    exact = d.groupby(["origin", "y"]).agg(n=("tail_num", "size"), t=("tail_num", "nunique"))
    for r in flight_jobs.approx_distinct_tails(spark, root).collect():
        e = exact.loc[(r.origin, r.year)]
        assert r.flights_cnt == e.n and abs(r.tails - e.t) <= 0.05 * e.t


def test_top_routes_contain_every_clear_winner(spark, root, pdf):
    d = pdf.assign(y=pd.to_datetime(pdf.fl_date).dt.year)
    got = {}
    for r in flight_jobs.approx_top_routes(spark, root).collect():
        got.setdefault(r.year, []).append((r.rank, r.origin, r.dest, r.flights))
    for y, g in d.groupby("y"):
        counts = g.groupby(["origin", "dest"]).size().sort_values(ascending=False)
        rows = sorted(got[y])
        assert len(rows) == min(20, len(counts)) and [x[0] for x in rows] == list(range(1, len(rows) + 1))
        for _, o, de, est in rows:
            assert abs(est - counts[(o, de)]) <= 0.01 * len(g)
        twentieth = counts.iloc[min(19, len(counts) - 1)]
        must = {k for k, c in counts.items() if c > twentieth + 0.02 * len(g)}
        assert must <= {(o, de) for _, o, de, _ in rows}


def _rows(df, cols):
    return sorted(tuple(None if isinstance(v, float) and math.isnan(v) else
                        round(v, 9) if isinstance(v, float) else v for v in r)
                  for r in df.select(*cols).collect())


def test_stream_master_records_equals_latest_version(spark, root):
    cols = ["report_id", "version", "status", "severity", "loaded_at", "versions"]
    assert _rows(streams.stream_master_records(spark, root), cols) == \
        _rows(records.report_latest_version(spark, root), cols)


def test_stream_media_catalog_equals_latest_listing(spark, root):
    latest = stage_ops.latest_media(src.media_listing(spark, root))
    cols = ["relative_path", "size", "last_modified", "etag"]
    assert _rows(streams.stream_media_catalog(spark, root), cols) == _rows(latest, cols)
