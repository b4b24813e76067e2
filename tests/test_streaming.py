"""Streaming jobs: equal to the batch operators, and unchanged by batch splits and restarts."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from bazaar.schemas import REQUESTS
from bazaar.streaming import ingest, ledger_stream, rate_windows, source, vote_stream
from bazaar.tables import table_path
from tests.helpers import duck


def _split_log(root: str, folder: str, parts: int) -> list[str]:
    """The request log cut into `parts` files in arrival order (a copy made for the test)."""
    table = pq.read_table(table_path(root, "requests"))
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"requests-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), f"{folder}/{name}")
        names.append(name)
    return names


def test_ingest_survives_restart(spark, sf001, scratch_dir):
    src = f"{scratch_dir}/log"
    names = _split_log(sf001, src, 4)
    staged = f"{scratch_dir}/staged"
    os.makedirs(staged)
    work = f"{scratch_dir}/work"
    for i, name in enumerate(names):
        os.link(f"{src}/{name}", f"{staged}/{name}")
        if i in (1, 3):  # two runs: the second resumes from the first's checkpoint
            ingest.ingest_requests(spark, staged, work, files_per_trigger=1)
    got = {r.action: (r.requests, r.copies_dropped, r.first_ts, r.last_ts)
           for r in ingest.ingest_summary(spark, work).collect()}
    con = duck(sf001)
    want = {r[0]: (r[1], r[2] - r[1], r[3], r[4]) for r in con.execute(
        "SELECT action, count(DISTINCT seq), count(*), min(ts), max(ts) FROM requests GROUP BY 1").fetchall()}
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}
    written = spark.read.parquet(f"{work}/by_action")
    assert written.count() == written.select("seq").distinct().count()


def test_rate_windows(spark, sf001, scratch_dir):
    src = f"{scratch_dir}/log"
    _split_log(sf001, src, 3)
    work = f"{scratch_dir}/work"
    rate_windows.count_request_windows(spark, src, work)
    got = {(r.window_start, r.action): (r.requests, r.distinct_users)
           for r in rate_windows.window_counts(spark, work).collect()}
    con = duck(sf001)
    want = {(r[0].replace(tzinfo=None), r[1]): (r[2], r[3]) for r in con.execute(
        "SELECT date_trunc('hour', ts) AS w, action, count(DISTINCT seq), count(DISTINCT user_id) "
        "FROM requests GROUP BY 1, 2").fetchall()}
    assert {(k[0].replace(tzinfo=None), k[1]): v for k, v in got.items()} == want


def test_late_and_disordered_requests_count(spark, scratch_dir):
    """A log made up for the test: the later request arrives first, and one arrives 32 days late."""
    ts = lambda day: dt.datetime(2024, 11, 1) + dt.timedelta(days=day)
    rows = [{"seq": 2, "ts": ts(40), "op": "withdraw", "amount": "1"}, {"seq": 1, "ts": ts(39), "op": "top_up", "amount": "1"},
            {"seq": 4, "ts": ts(41), "op": "top_up", "amount": "1"}, {"seq": 3, "ts": ts(8), "op": "top_up", "amount": "1"}]
    src = f"{scratch_dir}/requests.parquet"
    for row in rows:
        spark.createDataFrame([dict.fromkeys(REQUESTS.fieldNames()) | row | {"user_id": 7, "action": "balance"}], REQUESTS).coalesce(1).write.mode("append").parquet(src)
    folder, glob = source.request_log(spark, scratch_dir)
    assert (folder, glob) == (src, "*.parquet")
    members, stored = spark.createDataFrame([(7,)], "id long"), spark.createDataFrame([], "user_id long, balance_cents long")
    ledger_stream.run_ledger_stream(spark, folder, members, stored, f"{scratch_dir}/work", glob)
    assert [tuple(r) for r in ledger_stream.ledger_balances(spark, f"{scratch_dir}/work", members, stored).collect()] == [(7, 200, 4, 0, 0)]
    ingest.ingest_requests(spark, folder, f"{scratch_dir}/ingest", glob)
    assert spark.read.parquet(f"{scratch_dir}/ingest/by_action").count() == 4


SMALL_FILE_JOBS = [
    (ledger_stream, "ledger_stream_job"),
    (vote_stream, "vote_stream_job"),
    (ingest, "request_log_ingest_job"),
    (rate_windows, "request_rate_windows_job"),
]


@pytest.mark.parametrize("module, job", SMALL_FILE_JOBS, ids=[job for _, job in SMALL_FILE_JOBS])
def test_small_files_share_a_micro_batch(spark, sf001, scratch_dir, monkeypatch, module, job):
    tables = f"{scratch_dir}/tables"
    _split_log(sf001, f"{tables}/requests.parquet", 4)
    for name in os.listdir(sf001):
        if name != "requests.parquet":
            os.symlink(f"{sf001}/{name}", f"{tables}/{name}")
    whole = getattr(module, job)(spark, sf001).collect()
    monkeypatch.setattr(module, "scratch_folder", lambda *_: f"{scratch_dir}/work")
    assert sorted(getattr(module, job)(spark, tables).collect()) == sorted(whole) != []
    for query in os.listdir(f"{scratch_dir}/work/_checkpoints"):
        batches = [name for name in os.listdir(f"{scratch_dir}/work/_checkpoints/{query}/offsets") if name.isdigit()]
        assert len(batches) <= 2  # a last one without files may close windows
