"""Audience jobs: ad frequency, reach, tag affinity, click attribution and lookalikes of resolved users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import audience, profiles
from adlens.operators.identity import resolve_identities
from adlens.plans import inputs
from adlens.plans.identity import IDENTITY_COMPONENTS_CTE
from adlens.plans.sql_parts import ALL_IDS_SQL, HAS_ID_SQL
from adlens.plans.tagging import row_tags_sql
from adlens.settings import checkpointed


def ad_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users saw each advertiser exactly n times, and their clicks, for setting frequency caps."""
    log = inputs.log(spark, data_dir)
    return audience.ad_frequency(log, resolve_identities(log))


def advertiser_reach_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, new and cumulative users of each advertiser, to see when a campaign stops finding new people."""
    log = inputs.log(spark, data_dir)
    return audience.advertiser_reach_by_day(log, resolve_identities(log))


def click_attribution(spark: SparkSession, data_dir: str, window: int = 86_400) -> DataFrame:
    """Clicks credited to the impressions before them, to show which creatives earn clicks and how fast."""
    log = inputs.log(spark, data_dir)
    return audience.click_attribution(log, checkpointed(resolve_identities(log)), window)


def _profiles(spark: SparkSession, data_dir: str, components: DataFrame) -> DataFrame:
    """Each user's tag counts, without ids as tags."""
    counts = profiles.unified_profiles(*inputs.tag_inputs(spark, data_dir), components, with_ids=False)
    return counts.withColumnRenamed("user_key", "user")


def audience_tag_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags that are over-represented among the users who click an advertiser's ads."""
    log = inputs.log(spark, data_dir)
    components = checkpointed(resolve_identities(log, numbered=True))
    clicked = checkpointed(audience.audiences(log, components))
    tags = checkpointed(_profiles(spark, data_dir, components).select("user", "tag"))
    return audience.audience_tag_affinity(tags, clicked)


def lookalike_users(spark: SparkSession, data_dir: str, advertiser: int = 1) -> DataFrame:
    """Users outside an advertiser's audience by how closely their profiles resemble it."""
    log = inputs.log(spark, data_dir)
    components = checkpointed(resolve_identities(log))
    clicked = audience.audiences(log, components).where(F.col("advertisersid") == advertiser).select("user")
    return audience.lookalike_users(checkpointed(_profiles(spark, data_dir, components)), checkpointed(clicked))


# DuckDB statements of what each job returns (input tables registered as views); the tests run them as specifications.

_TIME_SQL = (
    "CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN TRY_CAST(requestdate AS TIMESTAMP) END"
)

_ENGAGEMENTS_CTE = f"""{IDENTITY_COMPONENTS_CTE},
engagements AS (
  SELECT c.component AS user_key, coalesce(l.advertisersid, 0) AS advertisersid,
         coalesce(l.adcreativeid, 0) AS adcreativeid, l.requestmode = 2 AS shown, {_TIME_SQL} AS t
  FROM adlog l JOIN components c ON c.id = ({ALL_IDS_SQL})[1]
  WHERE ({HAS_ID_SQL}) AND l.requestmode IN (2, 3) AND l.iseffective = 1
)"""

AD_FREQUENCY_SQL = f"""
WITH RECURSIVE {_ENGAGEMENTS_CTE},
users AS (
  SELECT advertisersid, user_key, count(*) FILTER (WHERE shown) AS frequency, count(*) FILTER (WHERE NOT shown) AS clicks
  FROM engagements GROUP BY 1, 2
)
SELECT advertisersid, frequency, count(*)::BIGINT AS users, sum(clicks)::BIGINT AS clicks
FROM users WHERE frequency > 0 GROUP BY 1, 2"""

ADVERTISER_REACH_SQL = f"""
WITH RECURSIVE {_ENGAGEMENTS_CTE},
shown AS (SELECT advertisersid, user_key, CAST(t AS DATE) AS day FROM engagements WHERE shown AND t IS NOT NULL),
days AS (SELECT advertisersid, day, count(*)::BIGINT AS impressions, count(DISTINCT user_key)::BIGINT AS users FROM shown GROUP BY 1, 2)
SELECT d.advertisersid, d.day, d.impressions, d.users,
  (SELECT count(*) FROM (SELECT user_key FROM shown s WHERE s.advertisersid = d.advertisersid
                         GROUP BY user_key HAVING min(s.day) = d.day))::BIGINT AS new_users,
  (SELECT count(DISTINCT user_key) FROM shown s WHERE s.advertisersid = d.advertisersid AND s.day <= d.day)::BIGINT AS reach
FROM days d"""

CLICK_ATTRIBUTION_SQL = f"""
WITH RECURSIVE {_ENGAGEMENTS_CTE},
timed AS (SELECT row_number() OVER () AS n, * FROM engagements WHERE t IS NOT NULL),
matched AS (
  SELECT c.advertisersid, i.adcreativeid, date_diff('second', i.t, c.t) AS delay,
         row_number() OVER (PARTITION BY c.n ORDER BY i.t DESC, i.adcreativeid) AS place
  FROM timed c LEFT JOIN timed i ON i.shown AND i.user_key = c.user_key AND i.advertisersid = c.advertisersid
       AND i.t <= c.t AND i.t >= c.t - INTERVAL 24 HOUR
  WHERE NOT c.shown
),
every_row AS (
  SELECT advertisersid, adcreativeid, 0 AS impressions, 1 AS clicks, delay FROM matched WHERE place = 1
  UNION ALL SELECT advertisersid, adcreativeid, 1, 0, NULL FROM timed WHERE shown
)
SELECT advertisersid, adcreativeid, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       avg(delay) AS mean_delay
FROM every_row GROUP BY 1, 2"""

_PROFILES_CTE = f"""{_ENGAGEMENTS_CTE},
{row_tags_sql(key='first_id', where=HAS_ID_SQL, extra_cols=f'({ALL_IDS_SQL})[1] AS first_id')},
profiles AS (
  SELECT c.component AS user_key, t.tag, count(*)::BIGINT AS cnt
  FROM all_tags t JOIN components c ON c.id = t.key GROUP BY 1, 2
),
audience AS (SELECT DISTINCT advertisersid, user_key FROM engagements WHERE NOT shown)"""

AUDIENCE_TAG_AFFINITY_SQL = f"""
WITH RECURSIVE {_PROFILES_CTE},
tagged AS (
  SELECT a.advertisersid, p.tag, count(*)::BIGINT AS audience_users
  FROM audience a JOIN profiles p USING (user_key) GROUP BY 1, 2
)
SELECT t.advertisersid, t.tag, t.audience_users, e.all_users,
  100.0 * t.audience_users / s.size / (e.all_users / (SELECT count(DISTINCT user_key) FROM profiles)) AS affinity
FROM tagged t JOIN (SELECT tag, count(*)::BIGINT AS all_users FROM profiles GROUP BY 1) e USING (tag)
JOIN (SELECT advertisersid, count(*) AS size FROM audience GROUP BY 1) s USING (advertisersid)"""

LOOKALIKE_USERS_SQL = f"""
WITH RECURSIVE {_PROFILES_CTE},
members AS (SELECT user_key FROM audience WHERE advertisersid = 1),
lengths AS (SELECT user_key, sqrt(sum(cnt * cnt)) AS length FROM profiles GROUP BY 1),
parts AS (
  SELECT p.tag, sum(p.cnt / l.length) / (SELECT count(*) FROM members) AS part
  FROM profiles p JOIN lengths l USING (user_key) WHERE user_key IN (FROM members) GROUP BY 1
)
SELECT p.user_key, coalesce(sum(p.cnt * c.part), 0) / any_value(l.length) AS score
FROM profiles p JOIN lengths l USING (user_key) LEFT JOIN parts c USING (tag)
WHERE user_key NOT IN (FROM members) AND EXISTS (FROM members) GROUP BY 1"""
