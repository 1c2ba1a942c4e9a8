"""Test planning on real directories: per-request results from a shared listing, and their cost."""

from pyspark.sql.functions import col

from partflow.functions.reuse import built_once
from tests.building import timestamp_at


def make_mounts(root_dir):
    return {"s3://": root_dir / "store", "hdfs://": root_dir / "cluster"}


def test_cached_column_is_reusable_across_sessions_and_join_sides(spark):
    @built_once
    def multiply_id(factor):
        return (col("id") * factor).alias("multiple")

    assert multiply_id(2) is multiply_id(2)
    for session in (spark, spark.newSession()):
        doubled_df, tripled_df = (
            session.range(4).select(multiply_id(factor)) for factor in (2, 3)
        )
        offset_doubled_df = session.range(3, 9).select(multiply_id(2))
        assert doubled_df.join(tripled_df, "multiple").join(
            offset_doubled_df, "multiple"
        ).collect() == [(6,)]
