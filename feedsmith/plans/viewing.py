"""How long, how much and on how many devices people watch.

All reports work on cleaned feed rows.  A view lasts from its start for its play time;
times are milliseconds since 1970 while they are computed with.  One shared account
may hold a large part of all views, so nothing here needs a viewer's views in one
task: they are ordered within days (see :mod:`feedsmith.operators.running`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsmith.operators.running import running

DAY = 24 * 3600 * 1000


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _millis(time: str) -> Column:
    return F.timestamp_diff("MILLISECOND", _epoch(), F.col(time))


def _time(millis: Column) -> Column:
    return F.timestamp_add("MILLISECOND", millis, _epoch())


def _day(millis: str) -> Column:
    return F.floor(F.col(millis) / DAY)


def _played(views: DataFrame) -> DataFrame:
    """Views with a start, as ``start`` and ``end`` beside their columns."""
    return views.where("event_time is not null").withColumn("start", _millis("event_time")).withColumn("end", F.col("start") + F.col("play_time_ms"))


def viewing_sessions(clean: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of continuous watching: a view opens a new one if all earlier views
    of its viewer had ended more than ``gap_minutes`` before."""
    views = _played(clean.where("user_id != 0").distinct()).select("user_id", "session_id", "event_type", "start", "end").withColumn("day", _day("start"))
    views = running(views, ["user_id"], "day", "start", F.col("end"), "ended", F.max, with_own=False)
    opens = F.col("ended").isNull() | (F.col("start") - F.col("ended") > gap_minutes * 60_000)
    views = running(views, ["user_id"], "day", "start", F.when(opens, F.col("start")), "opened", F.max)
    return views.groupBy("user_id", "opened").agg(
        F.max("end").alias("end"), F.count(F.lit(1)).alias("views"),
        F.count_distinct("event_type").alias("titles"), F.count_distinct("session_id").alias("devices")).select(
        "user_id", _time(F.col("opened")).alias("session_start"), _time(F.col("end")).alias("session_end"), "views", "titles", "devices")


def _moments(played: DataFrame, keys: list[str]) -> DataFrame:
    """``n``: how many intervals of each group hold from ``moment`` on, for every
    moment at which one starts or ends; ``change`` is what this moment added."""
    events = played.select(*keys, F.explode(F.array(
        F.struct(F.col("start").alias("moment"), F.lit(1).alias("by")), F.struct(F.col("end").alias("moment"), F.lit(-1).alias("by")))).alias("e"))
    changes = events.groupBy(*keys, F.col("e.moment").alias("moment")).agg(F.sum("e.by").alias("change")).withColumn("day", _day("moment"))
    return running(changes, keys, "day", "moment", F.col("change"), "n")


def simultaneous_devices(clean: DataFrame) -> DataFrame:
    """Viewers with two or more devices playing at one moment: the most at once, when
    that was first, and for how long at least two played."""
    views = _played(clean.where("user_id != 0 and session_id != 'unknown' and play_time_ms > 0"))
    device = _moments(views, ["user_id", "session_id"])
    # A device counts once however many views it plays.
    turned = (F.col("n") > 0).cast("int") - (F.col("n") - F.col("change") > 0).cast("int")
    changes = (device.select("user_id", "moment", turned.alias("by")).where("by != 0")
               .groupBy("user_id", "moment").agg(F.sum("by").alias("change")).withColumn("day", _day("moment")))
    active = running(changes, ["user_id"], "day", "moment", F.col("change"), "n")
    # The time with two or more is the sum of the moments it ends less those it begins.
    shared = (F.col("n") - F.col("change") > 1).cast("long") - (F.col("n") > 1).cast("long")
    peak = F.max(F.struct("n", (-F.col("moment")).alias("first")))
    return active.groupBy("user_id").agg(peak.alias("peak"), F.sum(F.col("moment") * shared).alias("shared_ms")).where("peak.n > 1").select(
        "user_id", F.col("peak.n").cast("int").alias("peak_devices"), _time(-F.col("peak.first")).alias("peak_start"), "shared_ms")


def peak_concurrent_views(clean: DataFrame) -> DataFrame:
    """For each date the most views that played at once, when that was first, and the
    time played on it.  Views may run over several dates."""
    views = _played(clean.where("play_time_ms > 0").distinct())
    days = F.sequence(_day("start"), F.floor((F.col("end") - 1) / DAY))
    daily = views.select("start", "end", F.explode(days).alias("day"))
    # Cut at midnight, a view is counted on every date it plays on.
    daily = daily.select("day", F.greatest("start", F.col("day") * DAY).alias("start"), F.least("end", (F.col("day") + 1) * DAY).alias("end"))
    played = daily.groupBy("day").agg(F.sum(F.col("end") - F.col("start")).alias("played_ms"))
    hours = daily.select("day", F.explode(F.array(
        F.struct(F.col("start").alias("moment"), F.lit(1).alias("by")), F.struct(F.col("end").alias("moment"), F.lit(-1).alias("by")))).alias("e"))
    changes = hours.groupBy("day", F.col("e.moment").alias("moment")).agg(F.sum("e.by").alias("change")).withColumn("hour", F.floor(F.col("moment") / 3_600_000))
    peaks = running(changes, ["day"], "hour", "moment", F.col("change"), "n").groupBy("day").agg(
        F.max(F.struct("n", (-F.col("moment")).alias("first"))).alias("peak"))
    return peaks.join(played, "day").select(
        F.to_date(_time(F.col("day") * DAY)).alias("view_date"), F.col("peak.n").alias("peak_views"), _time(-F.col("peak.first")).alias("peak_time"), "played_ms")
