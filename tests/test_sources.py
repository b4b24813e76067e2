"""Round trips: CSV export and load, exported documents, versioned snapshots."""

import os

import pytest
from pyspark.sql import functions as F

from bazaar.operators import sellers
from bazaar.sources import csv_io, documents, snapshots
from bazaar.tables import TABLE_NAMES, load_tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_round_trip_is_lossless(spark, data_root, scratch_dir, folder):
    root = f"{data_root}/{folder}"
    export = f"{scratch_dir}/export"
    written = {r.table_name: r.rows_written for r in csv_io.export_tables_csv(spark, root, export).collect()}
    report = csv_io.load_marketplace_csv(spark, export, f"{scratch_dir}/loaded", "1", f"{scratch_dir}/quarantine")
    rows = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_rejected) for r in report.collect()}
    t = load_tables(spark, root)
    for name in TABLE_NAMES:
        n = t[name].count()
        assert written[name] == n
        assert rows[name] == (n, n, 0), name
        back = snapshots.read_version(spark, f"{scratch_dir}/loaded", "1", name)
        assert snapshots.same_rows(snapshots._comparable(t[name]),
                                   snapshots._comparable(back)).first().same, name


def test_csv_load_quarantines_bad_records(spark, scratch_dir):
    src = f"{scratch_dir}/bad/inventory"
    os.makedirs(src)
    with open(f"{src}/part.csv", "w") as fh:
        # Made-up records for the test: two good rows, one short, one unparsable, one too long.
        fh.write('1,2,3\n4,5\n6,x,7\n8,9,10,11\n12,13,"14"\n')
    good, bad = csv_io.read_table_csv(spark, src, "inventory")
    assert sorted(r.user_id for r in good.collect()) == [1, 12]
    assert sorted(r.reason for r in bad.collect()) == ["malformed record"] * 3


def test_empty_string_and_null_stay_apart(spark, scratch_dir):
    df = spark.createDataFrame([(1, "", None), (2, None, "x\ny"), (3, ' "q" ', "a,b")],
                               "seller_id long, body string, note string")
    csv_io.csv_ready(df).write.options(**csv_io.WRITE_OPTIONS).csv(f"{scratch_dir}/t")
    back = spark.read.schema("seller_id long, body string, note string").options(
        **{k: v for k, v in csv_io.READ_OPTIONS.items() if k not in ("columnNameOfCorruptRecord",)}
    ).csv(f"{scratch_dir}/t")
    assert sorted(back.collect()) == sorted(df.collect())


def test_snapshot_versions_are_immutable(spark, sf0001, scratch_dir):
    out = snapshots.snapshot_tables(spark, sf0001, f"{scratch_dir}/snap", "v1")
    rows = out.collect()
    assert len(rows) == len(TABLE_NAMES) and all(r.same for r in rows)
    with pytest.raises(FileExistsError):
        snapshots.publish_version(spark, {"members": load_tables(spark, sf0001).members},
                                  f"{scratch_dir}/snap", "v1")
    assert out.filter(F.col("rows") <= 0).count() == 0


def test_unfinished_attempt_stays_invisible(spark, sf0001, scratch_dir):
    t = load_tables(spark, sf0001)
    root = f"{scratch_dir}/versions"
    # A run that died after writing one table: its attempt folder has no marker.
    t.members.write.parquet(f"{snapshots.version_path(root, 'v2')}/attempt-dead/members")
    assert not snapshots.is_published(spark, root, "v2")
    with pytest.raises(FileNotFoundError):
        snapshots.read_version(spark, root, "v2", "members")
    snapshots.publish_version(spark, {"members": t.members}, root, "v2")
    assert snapshots.read_version(spark, root, "v2", "members").count() == t.members.count()
    with pytest.raises(FileExistsError):
        snapshots.publish_version(spark, {"members": t.members}, root, "v2")


def test_each_refresh_becomes_the_current_version(spark, sf0001, scratch_dir):
    target = f"{scratch_dir}/sellers"
    assert snapshots.current_version(spark, target) is None
    first = sellers.seller_dashboard_job(spark, sf0001, target)
    # An attempt that died before its marker was written stays invisible.
    first.limit(0).write.parquet(f"{target}/v=2/attempt-dead/seller_summary")
    assert snapshots.current_version(spark, target) == 1
    sellers.seller_dashboard_job(spark, sf0001, target)
    assert snapshots.current_version(spark, target) == 2
    assert snapshots.read_current(spark, target, "seller_summary").count() == first.count() > 0


@pytest.mark.parametrize("job, folder", [(documents.export_order_documents_job, "/order-documents-"),
                                         (documents.export_seller_review_documents_job, "/seller-review-documents-")])
def test_exported_documents_are_read_back(spark, sf001, job, folder):
    """They would be worked out a second time otherwise."""
    files = job(spark, sf001).inputFiles()
    assert files and all(folder in name for name in files)
