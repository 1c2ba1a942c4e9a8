"""Test jobs with no SQL equivalent: sketches and digests by brute force, models on held-out rows."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from partflow.audit.inventory import (
    approx_distinct_contents,
    approx_size_quantiles,
    sample_ranges_by_hash,
)
from partflow.audit.trees import directory_tree_digests, get_duplicate_directories
from partflow.conventions import DEFAULT_CHUNK_BYTES
from partflow.plans.downloads import balance_ranges_over_workers, plan_byte_ranges
from partflow.plans.sql import LISTING_CTES
from partflow.sources.tables import read_table
from partflow.telemetry import forecasts
from partflow.telemetry.receipts import read_runs_and_receipts
from tests.building import timestamp_at, md5
from tests.comparing import run_sql


@pytest.fixture(params=["stored", "odd"])
def data_dir(request, data_root, odd_dir):
    return data_root / "sf0.1" if request.param == "stored" else odd_dir


def query_by_bucket(select_sql, data_dir):
    rows = run_sql(
        f"WITH {LISTING_CTES} {select_sql} GROUP BY bucket", data_dir
    ).to_pylist()
    return {row.pop("bucket"): row for row in rows}


def digest_tree(files, directory, summaries):
    """Recursively compute a directory's digest, adding it and all subdirectories to ``summaries``."""
    relative_paths = [
        url.removeprefix(directory) for url in files if url.startswith(directory)
    ]
    names = sorted(
        {"".join(path.partition("/")[:2]) for path in relative_paths}, key=str.encode
    )
    digests = [
        files.get(directory + n) or digest_tree(files, directory + n, summaries)
        for n in names
    ]
    digest = md5(
        "".join(f"{name}\t{digest}\n" for name, digest in zip(names, digests)).encode()
    )
    summaries[directory] = (digest, len(names), len(relative_paths))
    return digest


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    buckets = query_by_bucket(
        "SELECT bucket, list_sort(list(size_bytes)) sizes FROM objects", data_dir
    )
    rows = approx_size_quantiles(spark, data_dir).collect()
    assert len(rows) == len(buckets)
    for row in rows:
        sizes = buckets[row.bucket]["sizes"]
        assert (row.object_count, row.max_bytes) == (len(sizes), sizes[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(1, math.floor((quantile - 0.005) * len(sizes)))
            assert (
                estimate
                in sizes[min_rank - 1 : math.ceil((quantile + 0.005) * len(sizes))]
            )


def test_approx_distinct_count_is_within_five_percent(spark, data_dir):
    exact_counts_sql = """SELECT bucket, count(*) AS objects, count(DISTINCT (size_bytes, etag)) AS contents
        FROM objects WHERE size_bytes > 0 AND etag IS NOT NULL"""
    buckets = query_by_bucket(exact_counts_sql, data_dir)
    rows = approx_distinct_contents(spark, data_dir).collect()
    assert len(rows) == len(buckets)
    for row in rows:
        assert (
            row.object_count
            == buckets[row.bucket]["objects"]
            >= row.distinct_contents
            >= 1
        )
        assert row.distinct_contents == pytest.approx(
            buckets[row.bucket]["contents"], rel=0.05
        )


def test_range_assignment_is_deterministic_and_balanced(spark, data_dir):
    ranges_df = balance_ranges_over_workers(spark, data_dir)
    assignment = sorted(ranges_df.collect())
    rerun_assignment = balance_ranges_over_workers(spark, data_dir).collect()
    assert assignment and assignment == sorted(rerun_assignment)
    common_columns = [name for name in ranges_df.columns if name != "worker_no"]
    planned_ranges = plan_byte_ranges(spark, data_dir).select(common_columns).collect()
    assert sorted(planned_ranges) == [
        tuple(row[name] for name in common_columns) for row in assignment
    ]

    loads_by_bucket = defaultdict(dict)
    for bucket, worker, load in (
        ranges_df.groupBy("bucket", "worker_no").sum("range_bytes").collect()
    ):
        loads_by_bucket[bucket][worker] = load
    for worker_loads in loads_by_bucket.values():
        assert worker_loads.keys() <= set(range(100))
        assert 100 * (max(worker_loads.values()) - DEFAULT_CHUNK_BYTES) <= sum(
            worker_loads.values()
        )


def test_presampling_does_not_change_the_sample(large_spark):
    objects_df = large_spark.range(3000).selectExpr(
        "string(id % 2) AS bucket", "string(id) AS object_key", "1L AS size_bytes"
    )
    sample_df = (
        sample_ranges_by_hash(objects_df, draws=5)
        .where("bucket = '0'")
        .orderBy("draw_no")
    )
    keys_in_hash_order = sorted(
        range(0, 3000, 2), key=lambda key: md5(f"0/{key}:0".encode())
    )
    assert [int(row.object_key) for row in sample_df.collect()] == keys_in_hash_order[
        :5
    ]


def test_tree_digests_and_duplicate_directories(any_spark, odd_dir):
    file_digests_sql = "SELECT url, coalesce(md5(content), '-') FROM cluster_files"
    table = run_sql(f"{file_digests_sql} WHERE NOT ends_with(url, '_SUCCESS')", odd_dir)
    expected = {}
    digest_tree(dict(zip(*table.to_pydict().values())), "hdfs://", expected)
    del expected["hdfs://"]

    digests_df = directory_tree_digests(any_spark, odd_dir)
    assert sorted(digests_df.collect()) == sorted(
        (url, *summary) for url, summary in expected.items()
    )
    duplicate_dirs = "hdfs://c:8020/deep/", "hdfs://c:8020/deep-twin/"
    assert get_duplicate_directories(digests_df).collect() == [(*duplicate_dirs, 2)]


def test_duration_model_outperforms_median_baseline(spark, data_root, tmp_path):
    runs_df = read_table(spark, data_root / "sf0.1", "transfer_runs")
    forecast_df = forecasts.predict_run_duration(
        spark, data_root / "sf0.1", tmp_path / "model"
    )
    labeled_pdf = forecast_df.toPandas().dropna()
    training_df = runs_df.where(
        "outcome = 'ok' AND source_bytes > 0 AND ended_at > started_at"
    ).where(runs_df.started_at < forecasts.TRAINING_CUTOFF)
    (median,) = training_df.select(
        F.median(expr("double(ended_at) - double(started_at)"))
    ).first()

    def median_abs_log_error(predicted):
        return np.median(np.abs(np.log(predicted / labeled_pdf.actual_seconds)))

    assert median_abs_log_error(
        labeled_pdf.predicted_seconds
    ) <= 0.8 * median_abs_log_error(median)
    assert (tmp_path / "model/metadata").exists()


@pytest.mark.parametrize(("size", "least_area"), [("sf0.01", 0.58), ("sf0.1", 0.70)])
def test_failure_model_meets_minimum_roc_auc(spark, data_root, size, least_area):
    scored_pdf = forecasts.predict_attempt_failure(spark, data_root / size).toPandas()
    failure_count = scored_pdf.failed.sum()
    rank_sum = scored_pdf.failure_risk.rank()[scored_pdf.failed].sum()
    roc_auc = (rank_sum - failure_count * (failure_count + 1) / 2) / (
        failure_count * (len(scored_pdf) - failure_count)
    )
    assert roc_auc >= least_area


def test_outcomes_after_cutoff_do_not_leak_into_models(spark, odd_dir, tmp_path):
    runs_df, receipts_df = read_runs_and_receipts(spark, odd_dir)
    nodes_df = read_table(spark, odd_dir, "cluster_nodes")

    def predict_risks(receipts_df, model_name):
        scored_df = forecasts.predict_failures(
            runs_df,
            receipts_df,
            nodes_df,
            f"{tmp_path}/{model_name}",
            timestamp_at(1500),
        )
        return [row.failure_risk for row in sorted(scored_df.collect())]

    def predict_seconds(runs_df, model_name):
        scored_df = forecasts.predict_durations(
            runs_df, f"{tmp_path}/{model_name}", timestamp_at(4)
        )
        return [row.predicted_seconds for row in scored_df.orderBy("run_id").collect()]

    is_ok_after_cutoff = (receipts_df.started_at >= timestamp_at(1500)) & (
        receipts_df.status == "ok"
    )
    relabeled_df = receipts_df.withColumn(
        "status", when(is_ok_after_cutoff, "lost").otherwise(receipts_df.status)
    )
    assert predict_risks(relabeled_df, "a") == pytest.approx(
        predict_risks(receipts_df, "b")
    )
    masked_runs_df = runs_df.withColumn(
        "ended_at", when(runs_df.started_at < timestamp_at(4), runs_df.ended_at)
    )
    assert predict_seconds(masked_runs_df, "c") == pytest.approx(
        predict_seconds(runs_df, "d")
    )


def test_models_predict_without_training_data(spark, odd_dir, tmp_path):
    runs_df, receipts_df = read_runs_and_receipts(spark, odd_dir)
    nodes_df = read_table(spark, odd_dir, "cluster_nodes")
    durations = forecasts.predict_durations(
        runs_df, f"{tmp_path}/a", timestamp_at(0)
    ).collect()
    risks = forecasts.predict_failures(
        runs_df, receipts_df, nodes_df, f"{tmp_path}/b", timestamp_at(0)
    ).collect()
    assert durations and all(0 < row.predicted_seconds < math.inf for row in durations)
    assert risks and all(0 <= row.failure_risk <= 1 for row in risks)
