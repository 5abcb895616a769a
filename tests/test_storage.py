"""Stored outputs: feature store reuse, compaction, batch upserts, the click stream and the CSV reader."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.oracle import canonical
from earlysignal.operators import activity, features, literature
from earlysignal.plans import feature_jobs, storage_jobs
from earlysignal.sources import load_course_tables
from earlysignal.sources.csv_ingest import COURSE_SCHEMAS, CSV_OPTIONS, read_typed_csv
from earlysignal.sources.tables import COURSE_TABLES, CourseTables, load_table
from earlysignal.streaming import activity_state
from earlysignal.streaming.activity_state import ActivityStateStore
from earlysignal.streaming.activity_stream import start_activity_stream
from earlysignal.streaming.upsert import upsert_by_landing_day


def test_feature_store_reuses_and_rebuilds(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    first = storage_jobs.refresh_feature_store(spark, sf001, store)
    second = storage_jobs.refresh_feature_store(spark, sf001, store)
    assert not first.reused and second.reused
    assert canonical(first.features.collect()) == canonical(second.features.collect())
    forced = storage_jobs.refresh_feature_store(spark, sf001, store, force=True)
    assert not forced.reused
    # a copy of the inputs with one click row changed must rebuild
    changed = tempfile.mkdtemp(prefix="inputs-")
    for n in COURSE_TABLES:
        df = spark.read.parquet(f"{sf001}/{n}.parquet")
        if n == "student_vle":
            df = df.withColumn("sum_click", F.when(F.monotonically_increasing_id() == 0, F.lit(999))
                               .otherwise(F.col("sum_click")))
        df.write.parquet(f"{changed}/{n}.parquet")
    third = storage_jobs.refresh_feature_store(spark, changed, store)
    assert not third.reused
    expect = features.feature_table(load_course_tables(spark, changed))
    assert canonical(third.features.collect()) == canonical(expect.collect())


def test_compaction_is_idempotent(spark, sf001):
    out = tempfile.mkdtemp(prefix="compact-")
    clicks = load_table(spark, sf001, "student_vle")
    once = storage_jobs.compact_click_log(spark, clicks, out)
    assert once.count() == clicks.distinct().count()
    twice = storage_jobs.compact_click_log(spark, once, out)
    assert canonical(twice.collect()) == canonical(once.collect())


def test_compaction_keeps_rows_that_differ_in_any_column(spark):
    t0, t1 = (dt.datetime(2023, 3, d, tzinfo=dt.timezone.utc) for d in (1, 2))
    rows = [
        ("AAA", "2023B", 1, 10, 5, 1, t0), ("AAA", "2023B", 1, 10, 5, 1, t1), ("AAA", "2023B", 1, 10, 5, 2, t0),
        ("AAA", "2023B", 1, None, 5, None, None), ("AAA", "2023B", 1, None, 5, 0, None), ("AAA", "2023B", None, 10, None, 1, t0),
        (None, "2023B", 1, 10, 5, 1, t0), (None, None, None, None, None, None, None),
    ]
    clicks = spark.createDataFrame(rows * 3, COURSE_SCHEMAS["student_vle"])
    compacted = storage_jobs.compact_click_log(spark, clicks, tempfile.mkdtemp(prefix="compact-"))
    assert canonical(compacted.collect()) == canonical(clicks.distinct().collect())
    assert compacted.count() == len(rows)


def test_compaction_stores_the_rows_of_a_student_together(spark, sf001):
    out = tempfile.mkdtemp(prefix="compact-")
    storage_jobs.compact_click_log(spark, load_table(spark, sf001, "student_vle"), out)
    files = glob.glob(f"{out}/v*/*/*/*.parquet")
    assert files
    for file in files:
        stored = pq.ParquetFile(file).read(["id_student", "date"]).to_pylist()
        assert stored == sorted(stored, key=lambda r: (r["id_student"], r["date"]))


def test_unfinished_compaction_is_not_read(spark, sf001):
    out = tempfile.mkdtemp(prefix="compact-")
    done = storage_jobs.compact_click_log(spark, load_table(spark, sf001, "student_vle"), out)
    os.makedirs(f"{out}/v99999999999999999999-stopped")  # newer, but its last file is missing
    assert storage_jobs.read_compacted(spark, out).count() == done.count() > 0


def test_fingerprint_sees_a_value_move_to_another_column(spark):
    rows = [spark.createDataFrame([r], "a STRING, b STRING") for r in ((None, "-20"), ("-20", None))]
    digests = {storage_jobs.table_fingerprint(df).first().digest for df in rows}
    assert len(digests) == 2


def test_clean_inputs_give_an_empty_quarantine(spark, sf001):
    tables = load_course_tables(spark, sf001)
    clean = CourseTables(**{n: df.limit(0) for n, df in tables.as_dict().items()})
    assert feature_jobs.quarantine_inputs(spark, clean, tempfile.mkdtemp(prefix="bad-") + "/rows").collect() == []


def test_csv_round_trip_keeps_every_value(spark, sf001):
    out = tempfile.mkdtemp(prefix="csv-")
    odd = spark.createDataFrame([(-1, "X", "2020A", ' a "b", c ', None, 3, "line\nbreak "), (-2, "X", " ", "back\\slash", 1, None, None)], COURSE_SCHEMAS["vle"])
    for n in COURSE_TABLES:
        df = load_table(spark, sf001, n)
        df = df.unionByName(odd) if n == "vle" else df
        df.write.options(**CSV_OPTIONS).csv(f"{out}/{n}")
        blank = {f.name: F.when(F.col(f.name) != "", F.col(f.name)) for f in df.schema if f.dataType.simpleString() == "string"}
        want, got = df.withColumns(blank), read_typed_csv(spark, f"{out}/{n}", n).withColumns(blank)  # CSV has one empty field for NULL and ""
        assert canonical(got.collect()) == canonical(want.select(*got.columns).collect()), n


def test_upsert_equals_batch_and_redo_is_safe(spark, sf001):
    # the landing days of each quarter move to its first day, for fewer batches
    quarter = F.date_trunc("quarter", "load_ts")
    clicks, vle = load_table(spark, sf001, "student_vle").withColumn("load_ts", quarter), load_table(spark, sf001, "vle")
    store = ActivityStateStore(spark, tempfile.mkdtemp(prefix="upsert-"), vle)
    merged = upsert_by_landing_day(store, clicks)
    assert len(merged) == clicks.select("load_ts").distinct().count() > 5 and store.committed() == merged
    expect = canonical(activity.activity_features(clicks, vle).collect())
    assert canonical(store.features().collect()) == expect
    assert upsert_by_landing_day(store, clicks) == []
    again = ActivityStateStore(spark, store.path, vle)
    assert not again.merge(clicks, merged[-1])
    assert again.merge(clicks, merged[-1] + 1)  # all rows repeat earlier ones
    assert canonical(again.features().collect()) == expect


def test_a_batch_rewrites_only_its_own_buckets(spark, sf001):
    clicks, vle = load_table(spark, sf001, "student_vle"), load_table(spark, sf001, "vle")
    store = ActivityStateStore(spark, tempfile.mkdtemp(prefix="upsert-"), vle)
    store.merge(clicks, 1)
    before = {r.f for r in store.features().select(F.input_file_name().alias("f")).distinct().collect()}
    one = clicks.where("date = 3").limit(1).withColumn("sum_click", F.lit(12345).cast("bigint"))
    store.merge(one, 2)
    after = {r.f for r in store.features().select(F.input_file_name().alias("f")).distinct().collect()}
    assert len({f.rsplit("/", 2)[1] for f in before}) > 10 and len({f.rsplit("/", 2)[1] for f in before - after}) == 1 == len(after - before)
    assert canonical(store.features().collect()) == canonical(activity.activity_features(clicks.unionByName(one), vle).collect())


def test_a_batch_stopped_before_its_commit_is_merged_again(spark, sf001, monkeypatch):
    clicks, vle = load_table(spark, sf001, "student_vle"), load_table(spark, sf001, "vle")
    early, late = clicks.where("date < 10"), clicks.where("date >= 5")
    path = tempfile.mkdtemp(prefix="upsert-")
    store = ActivityStateStore(spark, path, vle)
    store.merge(early, 1)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(activity_state, "write_small_file", stop)
        store.merge(late, 2)
    again = ActivityStateStore(spark, path, vle)
    assert again.committed() == [1] and canonical(again.features().collect()) == canonical(activity.activity_features(early, vle).collect())
    assert again.merge(late, 2)
    assert canonical(again.features().collect()) == canonical(activity.activity_features(clicks, vle).collect())


def test_many_landing_days_share_their_jobs_but_not_their_commits(spark, sf001, monkeypatch):
    vle = load_table(spark, sf001, "vle")
    landed = F.timestamp_seconds(F.pmod(F.coalesce("id_site", F.lit(0)), F.lit(60)) * 86400)  # 60 days made up for the test
    clicks = load_table(spark, sf001, "student_vle").withColumn("load_ts", landed)
    path = tempfile.mkdtemp(prefix="upsert-")
    write, written = activity_state.write_small_file, []

    def stop_at_fourth(*args):
        if len(written) == 3:
            raise KeyboardInterrupt
        written.append(write(*args))

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(activity_state, "write_small_file", stop_at_fourth)
        upsert_by_landing_day(ActivityStateStore(spark, path, vle), clicks)
    store = ActivityStateStore(spark, path, vle)
    days = sorted(r[0] for r in clicks.select((F.unix_seconds("load_ts") / 86400).cast("int")).distinct().collect())
    first = clicks.where(F.unix_seconds("load_ts") <= days[2] * 86400)
    assert store.committed() == days[:3] and canonical(store.features().collect()) == canonical(activity.activity_features(first, vle).collect())

    spark.sparkContext.setJobGroup("landing days", "the days left")
    merged = upsert_by_landing_day(store, clicks)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("landing days")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert merged == days[3:] and 0 < len(jobs) < len(merged)
    assert canonical(store.features().collect()) == canonical(activity.activity_features(clicks, vle).collect())


def test_stream_survives_restart(spark, sf001):
    run = tempfile.mkdtemp(prefix="stream-")
    clicks, vle = load_table(spark, sf001, "student_vle"), load_table(spark, sf001, "vle")
    day = F.floor(F.unix_seconds("load_ts") / 86400)
    cut = clicks.select(F.percentile_approx(day, [0.25, 0.5, 0.75], 1000)).first()[0]
    bounds = [None, *cut, None]
    for i in range(4):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond &= day > bounds[i]
        if bounds[i + 1] is not None:
            cond &= day <= bounds[i + 1]
        part = clicks.where(cond)
        # the second slice lands twice, as a replayed file would
        copies = 2 if i == 1 else 1
        for c in range(copies):
            part.coalesce(1).write.parquet(f"{run}/landing/slice{i}{c}")
        if i == 1:
            q, _ = start_activity_stream(spark, f"{run}/landing/*", clicks.schema, vle, f"{run}/store",
                                         f"{run}/checkpoint")
            q.awaitTermination()
    q, store = start_activity_stream(spark, f"{run}/landing/*", clicks.schema, vle, f"{run}/store", f"{run}/checkpoint")
    q.awaitTermination()
    assert canonical(store.features().collect()) == canonical(activity.activity_features(clicks, vle).collect())
    # with a new checkpoint the numbers start again, so its rows would be taken for batches merged before
    with pytest.raises(StreamingQueryException, match="another source"):
        q, _ = start_activity_stream(spark, f"{run}/landing/*", clicks.schema, vle, f"{run}/store", f"{run}/new-checkpoint")
        q.awaitTermination()


def test_rows_without_landing_time_are_merged(spark, sf001):
    clicks, vle = load_table(spark, sf001, "student_vle"), load_table(spark, sf001, "vle")
    clicks = clicks.withColumn("load_ts", F.when(F.col("id_student") % 3 != 0, F.date_trunc("year", "load_ts")))
    store = ActivityStateStore(spark, tempfile.mkdtemp(prefix="upsert-"), vle)
    assert upsert_by_landing_day(store, clicks)[0] == -1
    assert canonical(store.features().collect()) == canonical(activity.activity_features(clicks, vle).collect())


def test_csv_reader_selects_by_header(spark):
    d = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(d, "student_registration")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write("note,date_unregistration,date_registration,id_student,code_presentation,code_module\n")
        fh.write("x,,-45.0,7,2023J,FAL\n")
        fh.write("y,12,?,8,2023J,FAL\n")
    rows = sorted(read_typed_csv(spark, path, "student_registration").collect(), key=lambda r: r.id_student)
    assert rows[0].id_student == 7 and rows[0].date_registration == "-45.0" and rows[0].date_unregistration is None
    assert rows[1].date_registration == "?"
    bad = os.path.join(d, "vle")
    os.makedirs(bad)
    with open(os.path.join(bad, "part-0.csv"), "w") as fh:
        fh.write("id_site,code_module\n1,A\n")
    with pytest.raises(ValueError):
        read_typed_csv(spark, bad, "vle")


def test_a_large_csv_file_is_read_in_parts(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/vle"
    sites = spark.range(200_000).select(F.col("id").alias("id_site"), *[F.lit(v).cast("string").alias(c) for c, v in (  # made up for the test
        ("code_module", 'A "quoted", name'), ("code_presentation", "2020A"), ("activity_type", " quiz "), ("week_from", None), ("week_to", None), ("recommended", None))])
    sites.coalesce(1).write.options(**CSV_OPTIONS).csv(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        got = read_typed_csv(spark, path, "vle")
        assert got.rdd.getNumPartitions() > 5
        assert got.where("""code_module = 'A "quoted", name' AND activity_type = ' quiz '""").agg(F.count_distinct("id_site"), F.count("*")).first()[:] == (200_000, 200_000)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_excerpt_and_doi(spark):
    # made-up paper texts for the test
    docs = spark.createDataFrame(
        [(1, "  Early\twarning\n\nsystems work.  See doi 10.1234/ab.c-9.", None),
         (2, "no identifier here", "10.5555/meta"),
         (3, "x" * 600 + " 10.99999/late", ""),
         (4, "", None)],
        "doc_id BIGINT, text STRING, doi STRING")
    ex = {r.doc_id: r.excerpt for r in literature.document_excerpt(docs).collect()}
    assert ex[1] == "Early warning systems work. See doi 10.1234/ab.c-9."
    assert len(ex[3]) == 500 and ex[4] == ""
    doi = {r.doc_id: (r.doi, r.source) for r in literature.extract_doi(docs).collect()}
    assert doi[1] == ("10.1234/ab.c-9.", "text")
    assert doi[2] == ("10.5555/meta", "metadata")
    assert doi[3] == ("10.99999/late", "text")
    assert doi[4] == ("", "none")
