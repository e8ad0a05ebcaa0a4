"""Payroll snapshots and pet envelopes."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from marthouse.plans import payroll as P
from marthouse.plans import pets
from marthouse.sinks.files import write_csv
from marthouse.sources.schemas import PAYROLL_RECORD, PET_ENVELOPE
from tests.conftest import assert_same_rows, duck_rows, normalize


@pytest.mark.parametrize("query,sql", [
    (P.employee_salary_report, P.EMPLOYEE_SALARY_REPORT_SQL),
    (P.salary_report_by_snapshot, P.SALARY_REPORT_BY_SNAPSHOT_SQL),
    (P.export_payroll_snapshot, P.EXPORT_PAYROLL_SNAPSHOT_SQL),
], ids=["first", "by_snapshot", "export"])
def test_payroll_matches_reference_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


def test_null_salary_in_a_record_fails(spark, odd):
    with pytest.raises(Exception, match="salary"):
        P.salary_report_by_snapshot(spark, odd).collect()


def _rows(spark, rows):
    return spark.createDataFrame(rows, "object_key string, " + PAYROLL_RECORD.simpleString()[7:-1])


def test_blank_lines_count_but_are_not_records(spark):
    df = _rows(spark, [("a", "E1", "X", "D", "2"), ("a", None, None, None, None), ("a", "E2", "Y", "D", "3")])
    row = P.salary_stats(df).first()
    assert tuple(row) == (3, 2, 3, 2)


def test_half_even_rounding_of_the_mean(spark):
    df = _rows(spark, [("a", "E1", "X", "D", "2"), ("a", "E2", "Y", "D", "3")])
    assert P.salary_stats(df).first()["avg_salary"] == 2
    df = _rows(spark, [("a", "E1", "X", "D", "3"), ("a", "E2", "Y", "D", "4")])
    assert P.salary_stats(df).first()["avg_salary"] == 4


def test_decimal_salary_fails_and_empty_input_fails(spark):
    with pytest.raises(Exception, match="not an integer"):
        P.salary_stats(_rows(spark, [("a", "E1", "X", "D", "1.5")])).collect()
    with pytest.raises(Exception, match="no payroll records"):
        P.salary_stats(_rows(spark, [("a", None, None, None, None)])).collect()


def test_report_reads_only_the_first_object(spark, sf001, scratch):
    snaps = spark.read.parquet(f"{sf001}/payroll_snapshots.parquet")
    keys = sorted(r[0] for r in snaps.select("object_key").distinct().collect())
    for i, k in enumerate(keys):
        write_csv(snaps.where(F.col("object_key") == k).select(*P.FIELDS).repartition(3),
                  f"{scratch}/bucket/obj{i}", header=False)
    # Made-up damage: a later snapshot that cannot be read must not matter.
    os.makedirs(f"{scratch}/bucket/obj9")
    with open(f"{scratch}/bucket/obj9/part-0.csv", "w") as fh:
        fh.write("E1,only two fields\n")
    got = P.employee_report_job(spark, f"{scratch}/bucket", "first").collect()
    want = duck_rows(sf001, P.EMPLOYEE_SALARY_REPORT_SQL)
    assert normalize(tuple(r) for r in got) == normalize(want)


def test_snapshot_export_keeps_older_snapshots(spark, scratch):
    # Made-up payroll records with commas, quotes, outer spaces and an empty field.
    df = _rows(spark, [("k1", "E1", 'Doe, "Jo"', "  R&D ", "10"), ("k1", "E2", "", "Ops", "20"),
                       ("k1", "E3", None, "Ops", "30")])
    first = P.export_latest_snapshot(spark, df, f"{scratch}/store", "s1")
    assert normalize(tuple(r) for r in first.collect()) == normalize(
        tuple(r) for r in df.select(*P.FIELDS).collect())
    P.export_latest_snapshot(spark, df, f"{scratch}/store", "s2")
    assert sorted(os.listdir(f"{scratch}/store")) == ["snapshot=s1", "snapshot=s2"]
    with pytest.raises(Exception):
        P.export_latest_snapshot(spark, df, f"{scratch}/store", "s1")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_pets_match_reference_sql(spark, data_root, which):
    tables = f"{data_root}/{which}"
    assert_same_rows(pets.flatten_pet_records(spark, tables), tables, pets.FLATTEN_PET_RECORDS_SQL)


def test_pets_null_food_fails(spark):
    env = spark.createDataFrame([("e1", [("Rex", "dog", ["a", None], 2020, None)])], PET_ENVELOPE)
    with pytest.raises(Exception, match="NULL element"):
        pets.flatten_records(env).collect()


def test_pets_json_to_csv_job(spark, scratch):
    # Made-up envelopes: markup and commas in foods, a missing food list, outer spaces.
    src = f"{scratch}/landed"
    os.makedirs(src)
    with open(f"{src}/feed.json", "w") as fh:
        json.dump({"envelope_id": "e1", "pets": [
            {"name": " Mint ", "species": "rabbit", "favFoods": ["<b>oats</b>", "carrot, grated"],
             "birthYear": 2016, "photo": "p1"},
            {"name": "Juno", "species": "goat", "birthYear": 2014, "photo": "p2"}]}, fh, indent=2)
    with open(f"{src}/empty.json", "w") as fh:
        json.dump({"envelope_id": "e2"}, fh)
    rows = pets.json_to_flat_job(spark, src, f"{scratch}/flat").collect()
    text = "".join(open(os.path.join(f"{scratch}/flat", f)).read()
                   for f in sorted(os.listdir(f"{scratch}/flat")) if f.endswith(".csv"))
    assert text.splitlines()[0] == "name,species,birthYear,photo,favFoods"
    assert "Juno,goat,2014,p2,\n" in text
    assert '"<b>oats</b>, carrot, grated"' in text
    assert sorted(tuple(r) for r in rows) == [
        (" Mint ", "rabbit", "2016", "p1", "<b>oats</b>, carrot, grated"),
        ("Juno", "goat", "2014", "p2", "")]


def test_pets_malformed_json_fails(spark, scratch):
    src = f"{scratch}/bad"
    os.makedirs(src)
    with open(f"{src}/x.json", "w") as fh:
        fh.write('{"envelope_id": "e1", "pets": [{"name": "a"')
    with pytest.raises(Exception):
        pets.json_to_flat_job(spark, src, f"{scratch}/flat").collect()


def test_snapshot_reader_picks_latest_or_all(spark, sf001, scratch):
    snaps = spark.read.parquet(f"{sf001}/payroll_snapshots.parquet")
    keys = sorted(r[0] for r in snaps.select("object_key").distinct().collect())
    for i, k in enumerate(keys):
        write_csv(snaps.where(F.col("object_key") == k).select(*P.FIELDS).repartition(3),
                  f"{scratch}/bucket/obj{i}", header=False)
    latest = P.employee_report_job(spark, f"{scratch}/bucket", "latest").first()
    by_key = {r.object_key: r for r in P.salary_report_by_snapshot(spark, sf001).collect()}
    assert tuple(latest) == tuple(by_key[keys[-1]])[1:]
    everything = P.employee_report_job(spark, f"{scratch}/bucket", "all").first()
    assert everything.employees == snaps.count()
