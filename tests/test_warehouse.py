"""Warehouse loads: expected-result SQL, registration over existing files, overwrite in place."""

from __future__ import annotations

import os

import pytest

from fleetlake.functions.columns import normalize_columns


def test_name_collisions_raise(spark):
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], "`a-b` int, `A_b` int"))


def test_applying_a_batch_twice_leaves_the_driver_report(spark, sf0001, tmp_dir):
    from fleetlake.plans import keyed_jobs
    table = keyed_jobs.load_batches(spark, sf0001, f"{tmp_dir}/t")
    for batch in (1, 2, 2):
        keyed_jobs.update_driver_report(table, f"{tmp_dir}/r", batch)
    again = spark.read.schema(keyed_jobs.DRIVER_REPORT_SCHEMA).parquet(f"{tmp_dir}/r/batch=2")
    assert sorted(again.collect()) == sorted(keyed_jobs.incremental_driver_report(spark, sf0001).collect())
