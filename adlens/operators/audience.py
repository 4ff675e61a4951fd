"""What resolved users see and click: frequency, reach, affinity, attribution and lookalikes.

An event's user is the component of its first device id.  Events are always
counted per first id before they meet the components, and per user after it,
so a giant user made by shared placeholder ids brings a few sums instead of
its events.  ``components`` is ``(id, component)`` in every function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.funnel import engagement_flags
from adlens.functions.ids import all_user_ids, has_device_id
from adlens.functions.times import written_day, written_second


def engagements(log: DataFrame, *more: Column) -> DataFrame:
    """Impressions and clicks with a device id: ``first_id``, ``advertisersid``, ``impression``, ``click``, ``more``."""
    flags = engagement_flags()
    return log.where(has_device_id() & (flags["impressions"] | flags["clicks"])).select(
        all_user_ids()[0].alias("first_id"),
        F.coalesce("advertisersid", F.lit(0)).alias("advertisersid"),
        flags["impressions"].cast("long").alias("impression"),
        flags["clicks"].cast("long").alias("click"),
        *more,
    )


def with_user(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace ``first_id`` by the resolved ``user``."""
    users = components.select(F.col("id").alias("first_id"), F.col("component").alias("user"))
    return rows.join(users, "first_id").drop("first_id")


def _per_user(events: DataFrame, components: DataFrame, *keys: str) -> DataFrame:
    """Impressions and clicks per user and ``keys``."""
    sums = [F.sum("impression").alias("impression"), F.sum("click").alias("click")]
    return with_user(events.groupBy("first_id", *keys).agg(*sums), components).groupBy("user", *keys).agg(*sums)


def ad_frequency(log: DataFrame, components: DataFrame) -> DataFrame:
    """``(advertisersid, frequency, users, clicks)``: users who saw an advertiser exactly so often, and their clicks."""
    users = _per_user(engagements(log), components, "advertisersid").where("impression > 0")
    return users.groupBy("advertisersid", F.col("impression").alias("frequency")).agg(
        F.count("*").alias("users"), F.sum("click").alias("clicks")
    )


def advertiser_reach_by_day(log: DataFrame, components: DataFrame) -> DataFrame:
    """``(advertisersid, day, impressions, users, new_users, reach)`` for each day with impressions."""
    events = engagements(log, written_day(F.col("requestdate")).alias("day")).where("impression > 0 and day is not null")
    users = _per_user(events, components, "advertisersid", "day")
    # A user has at most one row a day here.
    first = F.min("day").over(Window.partitionBy("user", "advertisersid"))
    days = (
        users.withColumn("first", first)
        .groupBy("advertisersid", "day")
        .agg(
            F.sum("impression").alias("impressions"),
            F.count("*").alias("users"),
            F.count_if(F.col("day") == F.col("first")).alias("new_users"),
        )
    )
    return days.withColumn("reach", F.sum("new_users").over(Window.partitionBy("advertisersid").orderBy("day")))


def click_attribution(log: DataFrame, components: DataFrame, window: int = 86_400) -> DataFrame:
    """Credit each click to the latest impression of its user and advertiser up to ``window`` seconds earlier.

    Of equally late impressions the smallest ``adcreativeid`` gets the credit.
    Returns ``(advertisersid, adcreativeid, impressions, clicks, mean_delay)``;
    an advertiser's clicks without an impression share a row without creative.
    """
    creative = F.coalesce("adcreativeid", F.lit(0)).alias("adcreativeid")
    events = engagements(log, written_second(F.col("requestdate")).alias("second"), creative).where("second is not null")
    shown = events.groupBy("advertisersid", "adcreativeid").agg(F.sum("impression").alias("impressions"))

    # Everything that a user did in one second becomes one row, so a group has at most `window` rows.
    sums = [F.min("shown").alias("shown"), F.sum("click").alias("click")]
    keys = ["advertisersid", "second"]
    seconds = events.withColumn("shown", F.when(F.col("impression") > 0, F.col("adcreativeid")))
    seconds = with_user(seconds.groupBy("first_id", *keys).agg(*sums), components).groupBy("user", *keys).agg(*sums)
    seconds = seconds.select(
        "user",
        "advertisersid",
        F.floor(F.col("second") / max(window, 1)).alias("span"),
        "second",
        F.when(F.col("shown").isNotNull(), F.struct("second", "shown")).alias("shown"),
        "click",
    )
    # A click can also look back into the span before its own, of which only the last impression matters.
    carried = (
        seconds.where("shown is not null")
        .groupBy("user", "advertisersid", (F.col("span") + 1).alias("span"))
        .agg(F.max("shown").alias("shown"))
        .select("user", "advertisersid", "span", F.col("shown.second").alias("second"), "shown", F.lit(0).alias("click"))
    )
    earlier = Window.partitionBy("user", "advertisersid", "span").orderBy("second")
    latest = F.last("shown", ignorenulls=True).over(earlier.rowsBetween(Window.unboundedPreceding, 0))
    delay = F.col("second") - F.col("latest.second")
    credited = (
        seconds.unionByName(carried)
        .withColumn("latest", latest)
        .where("click > 0")
        .withColumn("delay", F.when(delay <= window, delay))
        .groupBy("advertisersid", F.when(F.col("delay").isNotNull(), F.col("latest.shown")).alias("adcreativeid"))
        .agg(F.sum("click").alias("clicks"), F.sum(F.col("delay") * F.col("click")).alias("delay"))
    )
    both = shown.where("impressions > 0").withColumns({"clicks": F.lit(0), "delay": F.lit(None).cast("long")})
    total = credited.withColumn("impressions", F.lit(0)).unionByName(both).groupBy("advertisersid", "adcreativeid")
    return total.agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        (F.sum("delay") / F.sum("clicks")).alias("mean_delay"),
    ).withColumn("mean_delay", F.when(F.col("clicks") > 0, F.col("mean_delay")))


def audiences(log: DataFrame, components: DataFrame) -> DataFrame:
    """``(user, advertisersid)``: who clicked whose ads."""
    clicks = engagements(log).where("click > 0").select("first_id", "advertisersid").distinct()
    return with_user(clicks, components).distinct()


# About so many pairs of a user's tag and advertiser are counted in one task.
PAIRS_PER_TASK = 1 << 19


def audience_tag_affinity(profiles: DataFrame, audience: DataFrame) -> DataFrame:
    """How much more often an advertiser's audience has a tag than all users do, 100 meaning equally often.

    ``profiles`` has one row per ``user`` and ``tag``, and every user has some
    tag.  Returns ``(advertisersid, tag, audience_users, all_users, affinity)``
    for the tags that an audience has.

    A user with many tags who clicks for many advertisers has very many pairs
    of them.  So tags are dealt out in groups, and a user's tags of one group
    travel in one row with the user's advertisers; they are paired where they
    are counted.
    """
    clicks = audience.groupBy("user").agg(F.count("*").alias("advertisers"))
    users = profiles.groupBy("user").agg(F.count("*").alias("tags")).join(clicks, "user", "left")
    pairs = F.sum(F.col("tags") * F.coalesce("advertisers", F.lit(0)))
    everyone, pairs = users.agg(F.count("*"), F.coalesce(pairs, F.lit(0))).first()
    groups = pairs // PAIRS_PER_TASK + 1
    group = F.pmod(F.xxhash64("tag"), F.lit(groups)).alias("group")

    sizes = audience.groupBy("advertisersid").agg(F.count("*").alias("size"))
    lists = audience.join(sizes, "advertisersid").groupBy("user").agg(
        F.collect_list(F.struct("advertisersid", "size")).alias("advertisers")
    )
    inside = profiles.join(audience.select("user"), "user", "left_semi").groupBy("user", group)
    inside = inside.agg(F.collect_list("tag").alias("tags")).join(lists, "user").select("group", "tags", "advertisers")
    # All users of a tag come along as the size of an audience without advertiser.
    nobody = F.struct(F.lit(None).cast(audience.schema["advertisersid"].dataType).alias("advertisersid"), F.col("users").alias("size"))
    overall = profiles.groupBy("tag").agg(F.count("*").alias("users"))
    overall = overall.select(group, F.array("tag").alias("tags"), F.array(nobody).alias("advertisers"))
    counted = (
        inside.unionByName(overall)
        .repartition(groups, "group")
        .select("group", F.explode("tags").alias("tag"), "advertisers")
        .select("group", "tag", F.inline("advertisers"))
        .groupBy("group", "tag", "advertisersid", "size")
        .agg(F.count("*").alias("audience_users"))
    )
    all_users = F.max(F.when(F.col("advertisersid").isNull(), F.col("size"))).over(Window.partitionBy("group", "tag"))
    share = F.col("audience_users") / F.col("size")
    return (
        counted.withColumn("all_users", all_users)
        .where("advertisersid is not null")
        .select(
            "advertisersid",
            "tag",
            "audience_users",
            "all_users",
            (100 * share / (F.col("all_users") / everyone)).alias("affinity"),
        )
    )


def lookalike_users(profiles: DataFrame, audience: DataFrame) -> DataFrame:
    """Mean cosine similarity between each user outside an audience and the users in it.

    ``profiles`` is ``(user, tag, cnt)`` and ``audience`` has one ``user`` a row.
    The mean over the audience is the product with one vector, the mean of its
    profiles scaled to length 1, so no two users are ever paired.  Returns
    ``(user_key, score)``, and nothing for an empty audience.
    """
    members = audience.select("user", F.lit(True).alias("member"))
    users = profiles.groupBy("user").agg(F.sqrt(F.sum(F.col("cnt").cast("double") ** 2)).alias("length"))
    users = users.join(members, "user", "left").withColumn("member", F.coalesce("member", F.lit(False)))
    inside = profiles.join(users.where("member"), "user")
    size = audience.count()
    centre = inside.groupBy("tag").agg(F.sum(F.col("cnt") / F.col("length")).alias("part"))
    products = profiles.join(centre, "tag").groupBy("user").agg(F.sum(F.col("cnt") * F.col("part")).alias("product"))
    score = F.coalesce("product", F.lit(0.0)) / F.col("length") / max(size, 1)
    return (
        users.where(~F.col("member") & F.lit(size > 0))
        .join(products, "user", "left")
        .select(F.col("user").alias("user_key"), F.least(score, F.lit(1.0)).alias("score"))
    )
