"""The command-line runner lists jobs, runs a job, and runs the standing jobs."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from fleetlake.__main__ import jobs, main


def test_lists_only_runnable_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "driver_totals" in names and "keyed_upsert" in names
    assert "load_batches" not in names and "route_one_upper" not in names
    assert set(names) == set(jobs())


def test_runs_a_job(spark, sf0001, tmp_dir):
    assert main(["run", "driver_totals", sf0001, f"{tmp_dir}/out"]) == 0
    assert pq.read_table(f"{tmp_dir}/out").num_rows == spark.read.parquet(
        f"{sf0001}/driver_roster.parquet").select("driverId", "name").distinct().count()


def test_standing_jobs(spark, sf0001, tmp_dir):
    # Made-up CSV exports for the warehouse report.
    folder = f"{tmp_dir}/csv"
    os.makedirs(folder)
    with open(f"{folder}/drivers.csv", "w") as f:
        f.write('driverId,name\n10,Ana Ruiz\n11,"Lee, Sam"\n12,Noor Haddad\n')
    with open(f"{folder}/timesheet.csv", "w") as f:
        f.write("driverId,hours-logged,miles-logged\n10,40,2000\n10,35,1800\n11,50,\n99,10,100\n,5,50\n")
    assert main(["warehouse-report", folder, "cli_wh", f"{tmp_dir}/wh", f"{tmp_dir}/report"]) == 0
    got = {r["driverId"]: (r["HOURS_LOGGED"], r["MILES_LOGGED"])
           for r in pq.read_table(f"{tmp_dir}/report").to_pylist()}
    assert got == {10: (75, 3800), 11: (50, None), 12: (None, None)}

    assert main(["archive-topic", "--archive", f"{tmp_dir}/a", "--checkpoint", f"{tmp_dir}/c",
                 "--replay", sf0001, "--until-caught-up"]) == 0
    archived = spark.read.schema("value string").json(f"{tmp_dir}/a").count()
    topic = spark.read.parquet(f"{sf0001}/event_messages.parquet").where("topic = 'fleet-driver-events'").count()
    assert archived == topic


def test_keyed_events_command(spark, sf0001, tmp_dir):
    from fleetlake.operators.keyed import KeyedTable
    folder = f"{tmp_dir}/events"
    os.makedirs(folder)
    for source, name in (("truck_events", "dangerous-driver.csv"), ("truck_events_extra", "extra-driver.csv")):
        pdf = pq.read_table(f"{sf0001}/{source}.parquet").to_pandas()
        pdf["eventTime"] = pdf["eventTime"].dt.tz_convert("UTC").dt.strftime("%Y-%m-%d %H:%M:%S.%f").str[:-3]
        for c in ("driverId", "routeId", "truckId"):
            pdf[c] = pdf[c].astype("Int64")
        pdf.to_csv(f"{folder}/{name}", index=False)
    table_path = f"{tmp_dir}/table"
    assert main(["keyed-events", folder, table_path, "--driver", "7", "--new", "Renamed"]) == 0
    table = KeyedTable(spark, table_path)
    assert table.batches() == [1, 2, 3]
    assert table.scan().where("driverId = 7 AND routeName = 'Renamed'").count() > 0
