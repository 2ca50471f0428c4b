"""A warehouse that lives through several runs: partitions, versions, CSV files
with other columns, and audits over runs. Patients and deliveries are made up
for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carelake import feeds, jobs
from carelake import queries as Q
from carelake.operators.numbering import number_rows
from carelake.operators.quality import Rule
from carelake.plans import audits
from carelake.plans.bronze import bronze_rows, merge_counts, merge_into_bronze
from carelake.plans.raw import feed_to_raw
from carelake.sources import partitions
from carelake.sources.csv_feeds import read_csv_feed
from carelake.sources.store import TableStore

HEADER = "Patient_ID,Patient_NAME,SEX,State,Age,Diease_name,Doctor_id,Doctors_name,DOB,Contact,email,address"


def patients(spark, rows):
    """Landed patient rows of (id, name, day of January 2024)."""
    columns = [*HEADER.split(","), "delivery_file", "delivered_at"]
    full = [(i, name, *[None] * 10, f"Patient_records_202401{day:02d}.csv", dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)) for i, name, day in rows]
    schema = ", ".join(f"{c} string" for c in columns[:-1]) + ", delivered_at timestamp"
    return feed_to_raw(spark.createDataFrame(full, schema), feed=feeds.PATIENT)


def data_files(path):
    found = {}
    for folder, _, names in os.walk(path):
        if "_merges" not in folder and "_staged" not in folder:
            found |= {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for n in names if n.endswith(".parquet")}
    return found


def names(table):
    return {r.patient_id: r.patient_name for r in table.read().collect()}


def test_one_key_leaves_other_partitions_alone(spark, tmp_path):
    table = TableStore(spark, str(tmp_path)).partitioned("bronze_patient", feeds.PATIENT.keys)
    merge_into_bronze(table, patients(spark, [(f"P{i}", "old", 1) for i in range(40)] + [(None, "nobody", 1)]), feeds.PATIENT, jobs.DEFAULT_CONTEXT, ["a"])
    before = data_files(tmp_path)
    merge_into_bronze(table, patients(spark, [(" P7 ", "new", 2), ("P7", "older", 1)]), feeds.PATIENT, jobs.DEFAULT_CONTEXT, ["b"])
    after = data_files(tmp_path)
    kept = set(before.items()) & set(after.items())
    folders = {os.path.dirname(f) for f in before}
    assert len(folders) > 2 and {os.path.dirname(f) for f, _ in kept} == folders - {os.path.dirname(f) for f in set(after) - set(before)}
    assert len({os.path.dirname(f) for f in set(after) - set(before)}) == 1
    assert names(table) == {f"P{i}": "new" if i == 7 else "old" for i in range(40)} | {None: "nobody"}
    assert table.merged_parts() == {"a", "b"}


def test_merged_rows_are_written_where_they_were_grouped(spark, tmp_path, monkeypatch):
    plans, place = [], partitions.PartitionedTable._placed

    def placed(*given):
        plans.append(place(*given))
        return plans[-1]

    monkeypatch.setattr(partitions.PartitionedTable, "_placed", placed)
    table = TableStore(spark, str(tmp_path)).partitioned("bronze_patient", feeds.PATIENT.keys)
    for day in (1, 2):
        merge_into_bronze(table, patients(spark, [(f"P{i}", str(day), day) for i in range(day, 60)]), feeds.PATIENT, jobs.DEFAULT_CONTEXT)
    for plan in plans:
        assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    folders = [os.path.dirname(f) for f in data_files(tmp_path)]
    assert len(folders) == len(set(folders)) > 2
    assert names(table) == {"P1": "1"} | {f"P{i}": "2" for i in range(2, 60)}


def test_a_table_with_other_partitions_is_updated(spark, tmp_path):
    table = partitions.PartitionedTable(spark, f"{tmp_path}/t", feeds.PATIENT.keys, partitions=3)
    for day in (1, 2):
        merge_into_bronze(table, patients(spark, [(f"P{i}", str(day), day) for i in range(day, 60)]), feeds.PATIENT, jobs.DEFAULT_CONTEXT)
    assert len({os.path.dirname(f) for f in data_files(tmp_path)}) == len(data_files(tmp_path)) == 3
    assert names(table) == {"P1": "1"} | {f"P{i}": "2" for i in range(2, 60)}


def test_a_small_batch_shuffles_only_its_keys(spark, tmp_path):
    table = TableStore(spark, str(tmp_path)).partitioned("bronze_patient", feeds.PATIENT.keys)
    merge_into_bronze(table, patients(spark, [(f"P{i}", "old", 1) for i in range(200)] + [(None, "old", 1)]), feeds.PATIENT, jobs.DEFAULT_CONTEXT)
    expected = {f"P{i}": "old" for i in range(200)} | {None: "old"}
    for day in range(2, 2 + partitions.SMALL_MERGES + 1):
        batch = patients(spark, [(f"P{day}", "new", day), (None, f"new {day}", day), (f"Q{day}", "new", day)])
        beside = table.beside(batch).count()
        assert beside == 2 if day < 2 + partitions.SMALL_MERGES else beside > 2
        merge_into_bronze(table, batch, feeds.PATIENT, jobs.DEFAULT_CONTEXT)
        expected |= {f"P{day}": "new", None: f"new {day}", f"Q{day}": "new"}
        assert table.read().count() == len(expected) and names(table) == expected


def test_a_large_batch_leaves_most_other_rows_unshuffled(spark, tmp_path):
    table = TableStore(spark, str(tmp_path)).partitioned("bronze_patient", feeds.PATIENT.keys)
    merge_into_bronze(table, patients(spark, [(f"P{i}", "old", 1) for i in range(400)] + [(None, "old", 1)]), feeds.PATIENT, jobs.DEFAULT_CONTEXT)
    batch = patients(spark, [(f"P{i}", "new", 2) for i in range(350, 550)] + [(None, "new", 2)])
    assert 51 <= table.beside(batch).count() < 150
    merge_into_bronze(table, batch, feeds.PATIENT, jobs.DEFAULT_CONTEXT)
    assert table.read().count() == 551
    assert names(table) == {f"P{i}": "old" for i in range(350)} | {f"P{i}": "new" for i in range(350, 550)} | {None: "new"}


@pytest.mark.parametrize("run", ["this", "another"])
def test_a_half_moved_merge_is_finished(spark, tmp_path, monkeypatch, run):
    table, moves, move = TableStore(spark, str(tmp_path)).partitioned("bronze_patient", feeds.PATIENT.keys), [], partitions.move

    def stopping(*given):
        moves.append(given)
        if len(moves) == 4:  # one folder is swapped, the next one only taken away
            raise KeyboardInterrupt
        move(*given)

    merge_into_bronze(table, patients(spark, [(f"P{i}", "old", 1) for i in range(40)]), feeds.PATIENT, jobs.DEFAULT_CONTEXT)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(partitions, "move", stopping)
        merge_into_bronze(table, patients(spark, [(f"P{i}", "new", 2) for i in range(40)]), feeds.PATIENT, jobs.DEFAULT_CONTEXT)
    if run == "another":
        monkeypatch.setattr(partitions, "_RUN", "another")
    assert names(table) == {f"P{i}": "new" for i in range(40)}
    merge_into_bronze(table, patients(spark, [("P1", "newer", 3)]), feeds.PATIENT, jobs.DEFAULT_CONTEXT)
    assert names(table) == {f"P{i}": "newer" if i == 1 else "new" for i in range(40)}


@pytest.mark.parametrize("stopped_at", ["staging", "replacing"])
def test_a_stopped_merge_is_repaired(spark, tmp_path, monkeypatch, stopped_at):
    table = TableStore(spark, str(tmp_path)).partitioned("bronze_patient", feeds.PATIENT.keys)
    merge_into_bronze(table, patients(spark, [("P1", "old", 1), ("P2", "old", 1)]), feeds.PATIENT, jobs.DEFAULT_CONTEXT, ["a"])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        if stopped_at == "staging":
            patched.setattr(partitions, "write_text", stop)
        else:
            patched.setattr(partitions.PartitionedTable, "_replace_partitions", stop)
        merge_into_bronze(table, patients(spark, [("P1", "new", 2)]), feeds.PATIENT, jobs.DEFAULT_CONTEXT, ["b"])
    if stopped_at == "staging":  # nothing was recorded: the table is as before, and the rows still pending
        assert names(table) == {"P1": "old", "P2": "old"} and table.merged_parts() == {"a"}
        merge_into_bronze(table, patients(spark, [("P1", "new", 2)]), feeds.PATIENT, jobs.DEFAULT_CONTEXT, ["b"])
    assert names(table) == {"P1": "new", "P2": "old"} and table.merged_parts() == {"a", "b"}


def test_versions_are_restored_and_retired(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for n in (1, 2, 3):
        store.replace(spark.range(n), "mart")
    begun = store.read("mart", 1)
    store.restore("mart", 2)
    assert list(store.versions("mart")) == [1, 2, 3, 4] and store.read("mart").count() == 2
    assert len(store.keep_newest("mart", 3)) == 1 and store.keep_newest("mart", 3) == []
    assert list(store.versions("mart")) == [2, 3, 4] and begun.count() == 1
    with pytest.raises(FileNotFoundError):
        store.read("mart", 1)
    with pytest.raises(ValueError):
        store.keep_newest("mart", 0)


@pytest.mark.parametrize("name", list(Q.MART_TABLES))
def test_marts_overwrite_their_table(spark, small_dir, tmp_path, name):
    store, table = TableStore(spark, str(tmp_path)), Q.MART_TABLES[name]
    first = getattr(Q, name)(spark, small_dir, store)
    assert getattr(Q, name)(spark, small_dir, store).count() == first.count() == store.read(table).count()
    assert list(store.versions(table)) == [1, 2]
    stamps = [r[0] for r in store.read(table).select(F.unix_micros("gold_load_timestamp")).distinct().collect()]
    assert stamps == [int(jobs.DEFAULT_CONTEXT.run_ts.timestamp()) * 1_000_000]


def test_csv_columns_go_by_name(spark, tmp_path):
    (tmp_path / "old.csv").write_text("Patient_ID,Patient_NAME,Age\nP1,Ann,40\nP2,\"Bo, \"\"B\"\"\nLee\",\"\"\n", encoding="utf-8")
    (tmp_path / "new.csv").write_text("﻿Preferred_contact,age,Patient_ID,Patient_NAME\nphone,41,P1, Ann \nemail,,P3,Cy\n", encoding="utf-8")
    (tmp_path / "empty.csv").write_text("", encoding="utf-8")
    df = read_csv_feed(spark, str(tmp_path), feeds.PATIENT.columns)
    assert df.columns == [*feeds.PATIENT.columns, "Preferred_contact", "delivery_file", "delivered_at"]
    rows = {(r.delivery_file, r.patient_id): (r.patient_name, r.age, r.Preferred_contact) for r in df.collect()}
    assert rows == {("old.csv", "P1"): ("Ann", "40", None), ("old.csv", "P2"): ('Bo, "B"\nLee', "", None),
                    ("new.csv", "P1"): (" Ann ", "41", "phone"), ("new.csv", "P3"): ("Cy", None, "email")}
    # The added column doesn't count towards the hash of a row.
    raw = feed_to_raw(df, feed=feeds.PATIENT).where("patient_id = 'P3'").first()
    assert raw.record_hash == spark.range(1).select(F.md5(F.lit("P3|Cy"))).first()[0]


def test_csv_folder_without_files(spark, tmp_path):
    assert read_csv_feed(spark, str(tmp_path), ["Patient_ID"]).columns == ["Patient_ID", "delivery_file", "delivered_at"]


@pytest.mark.parametrize("tasks", ["1", "7"])
def test_numbering_a_group_with_most_rows(spark, tasks):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [("hot", i * 37 % 1000) for i in range(1000)] + [(f"g{i % 50}", i) for i in range(400)] + [("hot", None)]
        found = number_rows(spark.createDataFrame(rows, "g string, x int"), "g", [F.col("x").asc_nulls_last()], "n", {"last": "x"}).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = []
    for g in {g for g, _ in rows}:
        values = sorted((x for h, x in rows if h == g), key=lambda x: (x is None, x))
        expected += [(g, x, i + 1, values[i - 1] if i else None) for i, x in enumerate(values)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_equal_rule_sets_change_nothing(spark, odd_dir):
    lay = Q.layers(spark, odd_dir)
    for r in audits.dq_rules_dry_run(lay.standardized_by_table, lay.rules, lay.rules, lay.ctx).collect():
        assert r.newly_dropped == r.won_back == 0 and r.kept_now == r.kept_next
    assert audits.dq_rules_dry_run(lay.standardized_by_table, [], [], lay.ctx).count() == 0


def test_rule_sets_are_compared_row_by_row(spark):
    rows = {"t": spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "x int"), "other": spark.range(1)}
    now, following = [[Rule("R", "r", "t", "x", condition, "")] for condition in ("x < 3", "x > 1")]
    found = audits.dq_rules_dry_run(rows, now, following, jobs.DEFAULT_CONTEXT).collect()
    assert [tuple(r) for r in found] == [("t", 5, 3, 3, 1, 1)]
    found = audits.dq_rules_dry_run(rows, [], following, jobs.DEFAULT_CONTEXT).collect()
    assert [tuple(r) for r in found] == [("t", 5, 5, 3, 2, 0)]


def test_cohort_filters(spark, odd_dir):
    everyone = dict.fromkeys(Q.COHORT)
    assert Q.filter_cohort(spark, odd_dir, **everyone).count() == Q.patient_master(spark, odd_dir).count()
    assert Q.filter_cohort(spark, odd_dir, **everyone | {"departments": ["NOWHERE"]}).count() == 0
    few = {r[0] for r in Q.filter_cohort(spark, odd_dir, **everyone | {"departments": ["CARDIOLOGY"]}).collect()}
    more = {r[0] for r in Q.filter_cohort(spark, odd_dir, **everyone | {"departments": ["CARDIOLOGY", "ENT"]}).collect()}
    assert few and few < more


def test_rollback_keeps_three_versions(spark, odd_dir):
    rows = jobs.gold_rollback(spark, odd_dir).collect()
    for mart in feeds.GOLD_MARTS:
        found = {r.version: r for r in rows if r.gold_table == mart}
        assert sorted(found) == [2, 3, 4] and [v for v, r in found.items() if r.is_current] == [4]
        assert (found[4].row_count, found[4].last_updated) == (found[2].row_count, found[2].last_updated)


def test_merge_counts(spark, tmp_path):
    table = TableStore(spark, str(tmp_path)).partitioned("bronze_patient", feeds.PATIENT.keys)
    landed = [(("P1", "Ann", 1), ("P2", "Bo", 1), (None, "nobody", 1)), (("P1", "Ann", 2), ("P1", "Ann", 2), (" P2", "Bob", 2), ("P3", "Cy", 2), (None, "older", 1))]
    counts = []
    for rows in (*landed, landed[-1]):
        raw = patients(spark, rows)
        batch = bronze_rows(raw, feeds.PATIENT, jobs.DEFAULT_CONTEXT)
        counts.append(tuple(merge_counts(table.beside(batch), batch, feeds.PATIENT).first()))
        merge_into_bronze(table, raw, feeds.PATIENT, jobs.DEFAULT_CONTEXT)
    # Of the two rows without an id, which arrived together, the one with the greater hash stays.
    kept = names(table)[None] == "nobody"
    assert counts == [(3, 3, 0, 0), (5, 1, 1 + (not kept), 1 + kept), (5, 0, 0, 4)]


def test_daily_merges_end_where_one_load_does(spark, odd_dir):
    rows = jobs.bronze_daily_merges(spark, odd_dir).collect()
    for feed in feeds.FEEDS:
        merges = sorted((r for r in rows if r.bronze_table == feed.bronze_table), key=lambda r: r.delivery_date)
        for before, after in zip(merges, merges[1:]):
            assert after.row_count == before.row_count + after.inserted_keys
        assert not merges or merges[-1].row_count == Q.layers(spark, odd_dir).bronze(feed).count()


def test_repeating_a_run_changes_no_patient(spark, odd_dir, tmp_path):
    store, master = TableStore(spark, str(tmp_path)), Q.layers(spark, odd_dir).gold_marts()["patient_master"]
    store.replace(master.withColumn("gold_load_timestamp", F.timestamp_seconds(F.lit(1))), "patient_master")
    changed = master.withColumn("age", F.when(F.col("patient_id") == "P000000000001", 1).otherwise(F.col("age")))
    patient = master.where("patient_id = 'P000000000001'").count()
    assert jobs.update_master(store, master).count() == 0
    assert [(r.change, r.changed_columns) for r in jobs.update_master(store, changed).collect()] == [("CHANGED", "age")] * patient
    # Unchanged patients keep the first load stamp.
    assert store.read("patient_master").where(F.unix_micros("gold_load_timestamp") > 1_000_000).count() == patient


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_every_raw_row_is_accounted_for(spark, request, tmp_path, folder):
    data_dir, store = request.getfixturevalue(folder), TableStore(spark, str(tmp_path))
    rows = Q.lineage_trace(spark, data_dir, store).collect()
    lay = Q.layers(spark, data_dir)
    rejected = {r.source_table for r in lay.rejection_log.select("source_table").distinct().collect()}
    for feed in feeds.FEEDS:
        own = [r for r in rows if r.feed == feed.source]
        assert all(r.raw_rows == r.superseded + r.unkeyed + r.logged + r.unlogged + r.silver_rows and min(r[2:]) >= 0 for r in own)
        assert sum(r.raw_rows for r in own) == lay.raw(feed).count()
        assert sum(r.silver_rows for r in own) == lay.silver(feed).count()
        quarantined = store.read(f"quarantine_{feed.name}")
        assert quarantined.count() == sum(r.logged + r.unlogged for r in own)
        assert (sum(r.logged for r in own) > 0) == (feed.silver_table in rejected)
