"""Test joining group aggregates back to their source rows."""

from pyspark.sql import functions as F

from rosterspan.operators.groups import join_groups, filter_group_extremes
from rosterspan.session import settings_changed
from tests.builders import to_multiset, frame


def test_filter_group_extremes_aggregates_columns_independently_and_excludes_null_values(
    spark,
):
    minima_on_different_rows = [(1, 20, 1), (1, 40, 0)]
    tied = [(None, 20, 1), (None, 20, 0), (None, 20, 0)]
    with_nulls = [(3, None, 0), (3, 20, 1), (4, None, 0)]
    df = frame(
        spark,
        minima_on_different_rows + tied + with_nulls,
        "key int, finish int, flag int",
    )
    filtered_df = filter_group_extremes(
        df, ["key"], {"finish": F.min("finish"), "flag": F.min("flag")}
    )
    assert to_multiset(filtered_df) == to_multiset([(None, 20, 0), (None, 20, 0)])


def test_join_groups_uses_aqe_skew_join_for_hot_key(spark, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    df = spark.range(0, 100_000, numPartitions=8).withColumn(
        "key", F.expr("IF(id % 4 = 0, id % 500, -1)")
    )
    with settings_changed(spark, skew_join_conf):
        joined_df = join_groups(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 100_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
