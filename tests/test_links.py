"""Link counts and rankings at application times equal a plain join of all events, whatever the size of a key."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from riskweave.operators import links, running_counts
from riskweave.plans import jobs

from .conftest import assert_same_rows, data_root


def plain_counts(times, steps):
    """Count of each neighbour at each time by adding up all steps before it."""
    counts = {}
    for key, at in times:
        for owner, neighbour, second, n in steps:
            if owner == key and second <= at:
                counts[key, at, neighbour] = counts.get((key, at, neighbour), 0) + n
    return {k: n for k, n in counts.items() if n > 0}


def plain_top(counts, most):
    by_time = {}
    for (key, at, neighbour), n in counts.items():
        by_time.setdefault((key, at), []).append((-n, neighbour))
    return [(*k, neighbour, -n, i + 1) for k, found in by_time.items() for i, (n, neighbour) in enumerate(sorted(found)[:most])]


@pytest.fixture(scope="module")
def made_up():
    """Times and steps of a busy key and quiet ones, with ties, steps at the very second of a time, and keys without either."""
    r = random.Random(4)
    times = {("busy", r.randrange(5000)) for _ in range(300)} | {(f"k{i}", r.randrange(5000)) for i in range(40)}
    owners = ["busy"] * 8 + [f"k{i}" for i in range(45)]
    steps = {(r.choice(owners), f"n{r.randrange(12)}", r.randrange(-50, 5200)): r.randint(1, 3) for _ in range(2500)}
    return sorted(times), [(*k, n) for k, n in steps.items()]


def frames(spark, times, steps):
    return spark.createDataFrame(times, "k string, apply_s long"), spark.createDataFrame(steps, "k string, neighbour string, event_s long, n long")


def test_all_counts(spark, made_up):
    times, steps = made_up
    back = steps + [(k, neighbour, second + 700, -n) for k, neighbour, second, n in steps]
    for each in (steps, back):
        found = running_counts.counts_at(*frames(spark, times, each), "k", bucket_seconds=256).collect()
        assert_same_rows(found, [(*k, n) for k, n in plain_counts(times, each).items()])


@pytest.mark.parametrize("times_per_level", [2, 7, 1000])
def test_top_at_every_level(spark, made_up, times_per_level):
    times, steps = made_up
    found = running_counts.top_at(*frames(spark, times, steps), "k", 3, (1 << 40, 1024, 128, 16), times_per_level).collect()
    assert_same_rows(found, plain_top(plain_counts(times, steps), 3))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_levels_do_not_change_the_links(spark, folder, monkeypatch):
    t = jobs.Tables(spark, f"{data_root()}/{folder}")
    times = links._application_times(links.link_applications(t.loan_applications, "mobile", "mobile"), "mobile")
    steps = links.link_increments(t.mobile_events(), "mobile", "idnumber")
    direct = times.join(steps, "mobile").filter("event_s <= apply_s").groupBy("mobile", "apply_s", "neighbour").agg(F.sum("n").alias("link_count"))
    expected = running_counts.top_rows(direct, ["mobile", "apply_s"], 50)
    for times_per_level in (2, running_counts.TIMES_PER_LEVEL):
        found = running_counts.top_at(times, steps, "mobile", 50, times_per_level=times_per_level)
        assert_same_rows(found.collect(), expected.collect(), f"levels of {times_per_level}")


def test_planning_runs_no_job(spark):
    t = jobs.Tables(spark, f"{data_root()}/sf0.001")
    applications, events = t.loan_applications, t.mobile_events()
    spark.sparkContext.setJobGroup("planning", "")
    links.top_links(applications, events, "mobile", "mobile", "idnumber")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    spark.sparkContext.setJobGroup("", "")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["declared_edges", "top_links", "entity_links", "entity_links_by_device", "link_counts"])
def test_more_links_are_counted_by_more_tasks(spark, tmp_path, monkeypatch, job):
    # A made-up applicant with 60 events, each with a phone of its own.
    events = [{"eventoccurtime": str(1600000000 + i), "accountmobile": f"{13000000000 + i}", "deviceid": f"d{i}"} for i in range(60)]
    spark.createDataFrame([("a", "1", "2024-01-01")], "value string, mobile string, test_date string").write.parquet(f"{tmp_path}/loan_applications.parquet")
    spark.createDataFrame([("a", events)], "id string, id_value array<map<string,string>>").write.parquet(f"{tmp_path}/id_histories.parquet")
    monkeypatch.setattr(links, "LINKS_PER_TASK", 10)
    plan = plan_of(getattr(jobs, job)(spark, str(tmp_path)))
    assert re.search(r"hashpartitioning\(id#\d+, at#\d+L, neighbour#\d+, 7\), REPARTITION_BY_NUM", plan)
    assert "id_value" not in plan  # the events were read before, once


def test_each_event_gives_both_lookback_steps(spark):
    events = jobs.Tables(spark, f"{data_root()}/sf0.001").id_events()
    plan = plan_of(links._steps(events, "id", "accountmobile", links.LINK_LOOKBACK_SECONDS, store=False))
    assert "Union" not in plan  # the events are read once


def test_links_of_one_key_are_counted_by_many_tasks(spark):
    events = jobs.Tables(spark, f"{data_root()}/sf0.001").mobile_events().repartition("mobile")
    plan = plan_of(links.link_increments(events, "mobile", "idnumber"))
    assert re.search(r"hashpartitioning\(mobile#\d+, neighbour#\d+, event_s#\d+", plan)


def test_histories_are_not_sorted_to_be_chosen(spark):
    t = jobs.Tables(spark, f"{data_root()}/sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = plan_of(t.declared_phone_histories())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_repeated_events_are_counted_without_a_table_of_all_links(spark):
    # Made-up events: two copies and a third event with one of their contacts, all in one second.
    twice = ("a", "1700000000", "['1', '2']", "2")
    rows = [twice, twice, ("a", "1700000000", "['1']", None), ("a", "1700000001", None, ""), ("a", "bad", "['1']", "1")]
    events = spark.createDataFrame(rows, "id string, eventoccurtime string, contact_mobile string, accountmobile string").repartition("id")
    found = links.link_increments(events, "id")
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()
    totals = found.groupBy("id", "event_s", "neighbour").agg(F.sum("n")).collect()
    assert sorted(map(tuple, totals)) == [("a", 1700000000, "1", 3), ("a", 1700000000, "2", 4)]
