"""Editors, sessions, trending pages and wide events against row-by-row statements of their rules."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from tests.brute import curate_message, load_json
from tests.helpers import assert_same_rows
from pyspark.sql import functions as F

from changefeed.operators import bots, people, wiki_hours
from changefeed.plans import activity, topic
from changefeed.sources.tables import read_table


@pytest.mark.parametrize("job", ["active_editors_by_day", "user_activity_sessions", "new_editor_retention",
                                 "unusual_wiki_hours"])
def test_jobs_match_their_sql(spark, mid_dir, odd_dir, job):
    for folder in (mid_dir, odd_dir):
        assert_same_rows(getattr(activity, job)(spark, folder), folder, getattr(activity, f"{job.upper()}_SQL"))


def test_hours_are_judged_without_rounding(spark):
    end = dt.datetime(2026, 2, 18, 12)
    hour = end - dt.timedelta(hours=5)
    past = [hour - dt.timedelta(days=d) for d in range(1, 29)]
    # Five rows in each past hour count as a deviation of 1: 8 rows are 3 deviations above, 9 are more.
    rows = [(wiki, at) for wiki in ("at-limit", "above", "silent") for at in past for _ in range(5)]
    rows += [("at-limit", hour)] * 8 + [("above", hour)] * 9 + [("new", hour)] * 4 + [("rare", hour)] * 3 + [(None, hour)] * 50
    found = wiki_hours.unusual_hours(spark.createDataFrame(rows, "wiki string, event_ts timestamp"), end).collect()
    assert {tuple(r) for r in found if r.event_hour == hour} == {
        ("above", hour, 9, 5.0, "surge"), ("silent", hour, 0, 5.0, "drop"), ("new", hour, 4, 0.0, "surge")}


def test_bot_scores_tell_marked_bots_from_people(spark, mid_dir, workdir):
    users = activity.find_unmarked_bots(spark, mid_dir, features_path=f"{workdir}/features").collect()
    assert len(users) == spark.read.parquet(f"{workdir}/features").count()
    marked = [u.bot_score for u in users if u.marked]
    persons = [u.bot_score for u in users if u.marked is False]
    wins = sum((b > p) + (b == p) / 2 for b in marked for p in persons)
    assert wins >= 0.9 * len(marked) * len(persons)
    assert all(0 <= u.bot_score <= 1 for u in users)


def test_own_mark_and_name_leave_a_score_alone(spark, mid_dir):
    stg = activity.staged(spark, mid_dir)
    features = bots.user_features(stg)
    names = [r.user_name for r in features.orderBy(F.desc("events")).limit(2).collect()]
    before = {r.user_name: r.bot_score for r in bots.bot_scores(features).where(F.col("user_name").isin(names)).collect()}
    for name in names:
        own = F.col("user_name") == name
        for flag in (True, False, None):
            changed = stg.withColumn("is_bot", F.when(own, F.lit(flag).cast("boolean")).otherwise(F.col("is_bot"))).withColumn(
                "user_name", F.when(own, "renamed user").otherwise(F.col("user_name")))
            scores = bots.bot_scores(bots.user_features(changed)).where("user_name = 'renamed user'").collect()
            assert [r.bot_score for r in scores] == [before[name]]


def test_bot_scores_without_marks_or_rows(spark, small_dir):
    stg = activity.staged(spark, small_dir)
    unmarked = bots.bot_scores(bots.user_features(stg.withColumn("is_bot", F.lit(None).cast("boolean")))).collect()
    assert unmarked and all(r.marked is None and 0 <= r.bot_score <= 1 for r in unmarked)
    assert bots.bot_scores(bots.user_features(stg.limit(0))).count() == 0


def test_active_editors_without_edits(spark, small_dir):
    rows = activity.active_editors_by_day(spark, small_dir, as_of="2031-05-05 01:00:00").collect()
    assert len(rows) == 30 and {tuple(r)[1:] for r in rows} == {(0, 0, 0)}


def test_a_session_runs_over_days_and_ends_after_the_gap(spark):
    start = dt.datetime(2026, 2, 1, 23, 30)
    at = [0, 3600, 7200, 7200 + 3601, 3 * 86400, 3 * 86400 + 3600]
    rows = [("bot", start + dt.timedelta(seconds=s), "edit" if s else "log", f"t{i % 2}") for i, s in enumerate(at)]
    rows += [("busy", start + dt.timedelta(minutes=40 * i), "edit", None) for i in range(200)]  # through five days
    stg = spark.createDataFrame(rows, "user_name string, event_ts timestamp, event_type string, title string").withColumn(
        "event_date", F.to_date("event_ts"))
    plus = lambda s: start + dt.timedelta(seconds=s)
    assert {tuple(r) for r in people.activity_sessions(stg).collect()} == {
        ("bot", start, plus(7200), 3, 2, 2), ("bot", plus(10801), plus(10801), 1, 1, 1),
        ("bot", plus(at[4]), plus(at[5]), 2, 2, 2), ("busy", start, plus(199 * 2400), 200, 200, 0)}


def _trending(messages):
    editors = defaultdict(lambda: defaultdict(set))
    for m in messages:
        _, row = curate_message(m.value)
        if row and row[2] == "edit" and row[4] is False and row[5] is not None and row[3] is not None:
            editors[row[0].replace(minute=0, second=0)][row[1], row[5]].add(row[3])
    return {(hour, i, wiki, title, -n) for hour, pages in editors.items() for i, (n, _, _, wiki, title) in enumerate(
        sorted((-len(users), w.encode(), t.encode(), w, t) for (w, t), users in pages.items())[:10], 1)}


def test_trending_job_reads_the_whole_topic(spark, small_dir):
    assert {tuple(r) for r in activity.live_trending_pages(spark, small_dir).collect()} == _trending(
        read_table(spark, small_dir, "change_messages").collect())


def _wide(messages):
    kept, seen = set(), set()
    text = lambda v: v if isinstance(v, str) else None

    def number(v):
        if isinstance(v, bool) or not isinstance(v, (int, float)) or abs(v) == float("inf"):
            return None
        return int(v) if -2**63 <= int(v) < 2**63 else None

    for m in sorted(messages, key=lambda m: m.offset):
        _, row = curate_message(m.value)
        if row is None:
            continue
        e = load_json(m.value)
        part = {k: e[k] if isinstance(e.get(k), dict) else {} for k in ("meta", "length", "revision")}
        event_id = text(part["meta"].get("id")) or None
        if event_id is None or event_id not in seen:
            seen.add(event_id)
            kept.add((m.offset, event_id, *row[:7], *(text(e.get(k)) for k in ("comment", "log_type", "server_name")),
                      e["minor"] if isinstance(e.get("minor"), bool) else None,
                      *(number(part[k].get(i)) for k in ("length", "revision") for i in ("old", "new"))))
    return kept


def test_wide_events_match_the_rules_row_by_row(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        messages = read_table(spark, folder, "change_messages").collect()
        assert {tuple(r) for r in topic.enrich_topic_events(spark, folder).collect()} == _wide(messages)
