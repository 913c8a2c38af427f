"""Reading tables and dealing costly rows out to more tasks."""

from __future__ import annotations

from reelhouse.tables import read_table, spread


def test_spread_deals_rows_out_only_when_asked(spark, odd):
    one = read_table(spark, odd, "feed_responses").coalesce(1)
    assert spread(one) is one
    spark.conf.set("spark.reelhouse.parseTasks", "5")
    try:
        dealt = spread(one)
    finally:
        spark.conf.unset("spark.reelhouse.parseTasks")
    assert dealt.rdd.getNumPartitions() == 5
    assert sorted(r.response_id for r in dealt.collect()) == sorted(r.response_id for r in one.collect())
