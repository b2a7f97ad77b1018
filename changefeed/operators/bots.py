"""How automated accounts behave, learnt from marked bots, and how much every user behaves like one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.operators.marts import EDIT

# Columns of the feature table that describe behaviour; the scores use nothing else of a user.
COUNTS = ("events", "active_hours", "hours_of_day", "busiest_hour")
SHARES = ("edit_share", "article_share")
SHARE_STEPS = 8


def user_features(stg: DataFrame) -> DataFrame:
    """One row per user of the staged events: user_name, marked, and the columns of ``COUNTS`` and ``SHARES``.

    ``marked`` tells whether more of the user's events are flagged as a bot's than as a person's; null without any flag.
    Events are summed up per user and hour first, so a busy bot reaches the last step as a few hundred rows.
    """
    hourly = stg.where(F.col("user_name").isNotNull()).groupBy("user_name", "event_hour").agg(
        F.count("*").alias("events"), F.count_if(F.col("event_type") == EDIT).alias("edits"),
        F.count_if(F.col("namespace_id") == 0).alias("articles"),
        F.count_if("is_bot").alias("as_bot"), F.count_if(~F.col("is_bot")).alias("as_person"))
    hour_bit = F.call_function("shiftleft", F.lit(1), F.hour("event_hour"))
    as_bot, as_person, events = F.sum("as_bot"), F.sum("as_person"), F.sum("events")
    return hourly.groupBy("user_name").agg(
        F.when(as_bot + as_person > 0, as_bot > as_person).alias("marked"),
        events.alias("events"), F.count("*").alias("active_hours"),
        F.bit_count(F.bit_or(hour_bit)).cast("bigint").alias("hours_of_day"), F.max("events").alias("busiest_hour"),
        (F.sum("edits") / events).alias("edit_share"), (F.sum("articles") / events).alias("article_share"))


def bot_scores(features: DataFrame) -> DataFrame:
    """Every user's likeness to a marked bot, from 0 to 1: user_name, events, marked, bot_score.

    Naive Bayes over binned features: how much more often marked bots fall into a user's bins than people do. The
    user's own mark is taken out of all counts before, so it has no influence on the score. The model is one row with at
    most 64 bins for each feature.
    """
    bins = [F.concat(F.lit(f"{c}:"), F.floor(F.log2(c)).cast("string")) for c in COUNTS] + [
        F.concat(F.lit(f"{c}:"), F.floor(F.col(c) * SHARE_STEPS).cast("string")) for c in SHARES]
    binned = features.select("user_name", "events", "marked", F.array(*bins).alias("bins"))
    bots, people = F.count_if("marked"), F.count_if(~F.col("marked"))
    known = binned.where(F.col("marked").isNotNull())
    by_bin = known.select("marked", F.explode("bins").alias("bin")).groupBy("bin").agg(
        F.struct(bots.alias("bots"), people.alias("people")).alias("seen"))
    model = by_bin.agg(F.map_from_entries(F.collect_list(F.struct("bin", "seen"))).alias("model")).join(
        known.agg(bots.alias("bots"), people.alias("people")))

    own_bot = F.coalesce(F.col("marked").cast("int"), F.lit(0))
    own_person = F.coalesce((~F.col("marked")).cast("int"), F.lit(0))

    def share(kind: str, own, name):
        in_bin = F.coalesce(F.try_element_at("model", name)[kind], F.lit(0)) - own
        return (in_bin + 1) / (F.col(kind) - own + SHARE_STEPS)

    evidence = F.aggregate("bins", F.lit(0.0), lambda total, name: total + F.log(
        share("bots", own_bot, name) / share("people", own_person, name)))
    return binned.join(F.broadcast(model)).select(
        "user_name", "events", "marked", (1 / (1 + F.exp(-evidence / len(bins)))).alias("bot_score"))
