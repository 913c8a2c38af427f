"""Damaged bodies, repeated keys, long chains and tables stored as several files.

All bodies, lines and ids here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.json_checks import is_single_document
from reelhouse.operators.components import smallest_reachable
from reelhouse.operators.sketches import approx_distinct_ids_per_day
from reelhouse.plans import file_jobs, intake_jobs
from reelhouse.sources import files, formatted, payloads
from reelhouse.sources.responses import classify_responses
from reelhouse.streaming import jobs as streams
from reelhouse.tables import read_table


@pytest.mark.parametrize(
    "body, single",
    [('{"a":1}', True), ("[1,2]", True), ('{"a":1}]}', False), ("[1,2]]", False), ('{"a":1}],[{"b":2}', False), ('{"a":1} x', False)],
)
def test_a_body_is_one_document_with_nothing_after_it(spark, body, single):
    assert spark.createDataFrame([(body,)], "body string").select(is_single_document(F.col("body"))).first()[0] is single


@pytest.mark.parametrize(
    "body, kinds, single",
    [
        (None, "{[", False), ("", "{[", False), (" \n", "{[", False), (" \r\n\t[{}]\n ", "{[", True), ("{} \u2028", "{[", False), ("\u00a0{}", "{[", False),
        ("{},", "{[", False), ('{}, "x', "{[", False), ('{"a":1,"a":2}', "{[", True), ('"{}"', "{[", False), ("{}", "[", False), ("[]", "{", False), ("{'a':1}", "{", False),
    ],
)
def test_white_space_and_odd_ends_of_a_body(spark, body, kinds, single):
    assert spark.createDataFrame([(body,)], "body string").select(is_single_document(F.col("body"), kinds)).first()[0] is single


def test_a_body_is_parsed_once_to_classify_it(spark):
    schema = "response_id long, source string, snapshot_date date, request string, fetched_at timestamp, status int, content_type string, body string"
    classified = classify_responses(spark.createDataFrame([], schema))
    assert classified._jdf.queryExecution().analyzed().toString().count("from_json(") == 1


def test_a_quoted_object_is_no_movie(spark):
    body = '{"results":["{\\"id\\":5}",{"id":6}]}'
    rows = spark.createDataFrame([("p", body)], "request string, payload string").withColumn("snapshot_date", F.lit("2026-01-04").cast("date"))
    movies, rejects = payloads.parse_movie_envelopes(rows)
    assert [r.id for r in movies.collect()] == [6]
    assert [r.position for r in rejects.collect()] == [1]


def test_a_bad_array_element_leaves_its_neighbours(spark, scratch_dir):
    spark.createDataFrame([('[{"id":1},{"id":"x"},{"id":3}]',)], "value string").write.text(f"{scratch_dir}/lines")
    rows = files.read_episode_arrays(spark, f"{scratch_dir}/lines")
    good = files.drop_corrupt_records(rows)
    assert rows.count() == 3 and good.count() == 2
    assert sorted(r.id for r in good.collect()) == [1, 3]


def test_of_a_repeated_key_the_last_value_counts(spark):
    lines = spark.createDataFrame([("now_playing", '{"a":1,"a":"x"}')], "source string, line string")
    assert [tuple(r) for r in formatted.inferred_types(lines).collect()] == [("now_playing", "a", "string")]


def test_an_empty_title_is_a_title(spark):
    rows = spark.createDataFrame([("2026-01-04", 1, ""), ("2026-01-04", 1, "a")], "snapshot_date string, id long, title string")
    assert approx_distinct_ids_per_day(rows).first().est_titles == 2


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = smallest_reachable(chain.union(spark.createDataFrame([(900, 901), (7, 7)], "src long, dst long")))
    assert sorted((r.component, r["count"]) for r in found.groupBy("component").count().collect()) == [(0, 301), (900, 2)]


def test_line_counts_are_those_of_the_write(spark, sf001, scratch_dir):
    lines = read_table(spark, sf001, "formatted_lines").where("source = 'now_playing'")
    _, counts = intake_jobs.convert_formatted(spark, lines, f"{scratch_dir}/parquet")
    by_status = {r.status: r["count"] for r in formatted.classify_lines(lines).groupBy("status").count().collect()}
    assert {k: v for k, v in counts.items() if v} == by_status
    assert by_status["valid"] > 1


def test_a_landed_table_may_be_a_folder_of_part_files(spark, sf0001, scratch_dir):
    table = read_table(spark, sf0001, "feed_responses")
    table.where("status = 200").repartition(3).write.parquet(f"{scratch_dir}/landing/feed_responses.parquet")
    found = streams.stream_ingest_responses(spark, f"{scratch_dir}/landing", f"{scratch_dir}/lake")
    assert found.count() == table.where("status = 200").count()
    assert spark.read.parquet(f"{scratch_dir}/lake/accepted").where("body is null").count() == 0


def test_formatted_files_and_bulk_bodies_hold_every_record(spark, sf0001):
    movies = read_table(spark, sf0001, "movie_pages").select(F.explode("results"))
    assert file_jobs.scan_json_inferred(spark, sf0001).count() == movies.count()
    bodies = file_jobs.sink_search_bulk(spark, sf0001)
    assert bodies.select("snapshot_date").distinct().count() == read_table(spark, sf0001, "catalog_history").select("snapshot_date").distinct().count()
