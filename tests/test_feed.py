"""Payloads turn back into fields, and the feed into readings, however it falls into batches."""

import ast

import pytest
from pyspark.sql import functions as F

from aircask.functions.text import parse_record, render_record
from aircask.operators import readings as Q
from aircask.plans import stream_jobs
from aircask.session import run_dir
from aircask.sources.sinks import write_ordered_text
from aircask.streaming.feed import take_feed
from tests import brute
from tests.compare import assert_same, rows, spark_rows
from tests.test_readings import typed


def feed_model(folder):
    found, rejected = {}, 0
    for *_, payload in sorted(brute.pending_replay(folder)):
        reading = typed(ast.literal_eval(payload))
        rejected += reading is False
        if reading:
            found[reading[:2]] = reading[2]
    return rows((r[0], s, at, r[1], r[3], r[4], r[5]) for (s, at), r in found.items()), rejected


def test_payloads_turn_back_into_fields(spark):
    # Made-up fields with every kind of quote and escape.
    texts = ["", "a", "it's", 'say "x"', "it's \"x\"", "\\", "\\\\n", "\\'", "\t\n\r", "\ufeffx\ufeff", "\xa0\x00\x1f", " é\U000e0001😀",
             ", '", "', '", "]", "['a', 'b']", "\\x41", "\\u0041", "x" * 150_000 + "'\\", "\\" * 3000]
    data = [([t],) for t in texts] + [(texts,), (texts[::-1],), ([],)]
    df = spark.createDataFrame(data, "fields array<string>").withColumn("payload", render_record(F.col("fields")))
    for r in df.withColumn("back", parse_record(F.col("payload"))).collect():
        assert r.back == r.fields == ast.literal_eval(r.payload)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_feed_gives_the_last_readings(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    expected, rejected = feed_model(folder)
    assert expected and rejected
    assert_same(spark_rows(stream_jobs.feed_readings_stream(spark, folder)), expected, "feed")


def test_payloads_are_parsed_before_they_are_checked(spark, monkeypatch):
    plans, check = [], Q.check_readings

    def checked(records):
        plans.append(records._jdf.queryExecution().analyzed().toString())
        return check(records)

    monkeypatch.setattr(Q, "check_readings", checked)
    folder = run_dir(spark, "feed-test")
    write_ordered_text(spark.createDataFrame([(1, "['a']")], "seq long, payload string"), "seq", "payload", f"{folder}/feed")
    assert take_feed(spark, f"{folder}/feed", f"{folder}/out").count() == 1
    assert plans and not any("regexp_extract_all" in plan for plan in plans)


def test_feed_in_small_batches(spark, odd):
    """The same feed in many files, a few in a batch, with nothing new on a second run."""
    folder = run_dir(spark, "feed-test")
    expected, rejected = feed_model(odd)
    payloads = [(seq, payload) for seq, *_, payload in brute.pending_replay(odd)] + [(10**9, "no list")]
    write_ordered_text(spark.createDataFrame(payloads, "seq long, payload string"), "seq", "payload", f"{folder}/feed",
                       records_per_file=len(payloads) // 7)
    taken = take_feed(spark, f"{folder}/feed", f"{folder}/out", max_files=2)
    assert taken.select("batch_id").distinct().count() > 2
    n = taken.count()
    assert take_feed(spark, f"{folder}/feed", f"{folder}/out").count() == n
    bad = taken.where("kind = 'quarantine'")
    assert bad.count() == rejected + 1 and bad.where("reason is null or payload is null").count() == 0
    last = Q.last_readings(taken.where("kind = 'reading'"), "file_name", "line_no").drop("local_hour")
    assert_same(spark_rows(last), expected, "feed")
