"""Tagging and per-device profile jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import all_user_ids as all_ids_column
from adlens.functions.ids import has_device_id
from adlens.functions.ids import primary_user_id as primary_id_column
from adlens.operators import profiles, tags
from adlens.operators.apps import fill_app_name
from adlens.plans import inputs
from adlens.plans.sql_parts import (
    ALL_IDS_SQL,
    CELL_AREAS_CTE,
    CELLS_OF_LOG_CTE,
    DICTIONARY_CTE,
    FILLED_APPNAME_SQL,
    HAS_ID_SQL,
    PRIMARY_ID_SQL,
    blank_sql,
)
from adlens.settings import checkpointed, fresh_dir
from adlens.sources.files import write_profiles_text


def tag_ad_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-slot tags of each event: slot type code and slot name."""
    return tags.single_family(inputs.log(spark, data_dir), tags.ad_slot_tags())


def tag_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """App tag of each event, after filling blank names from the dictionary."""
    log = fill_app_name(inputs.log(spark, data_dir), inputs.dictionary(spark, data_dir))
    return tags.single_family(log, tags.app_tags(F.col("appname")))


def tag_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel tag of each event from its ad platform provider id."""
    return tags.single_family(inputs.log(spark, data_dir), tags.channel_tags())


def tag_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating system, network and carrier tags of each event."""
    return tags.single_family(inputs.log(spark, data_dir), tags.device_tags())


def tag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword tags of each event, stop words removed."""
    rows = inputs.log(spark, data_dir)
    return tags.expand_tags(rows, [tags.keyword_tags()], ["sessionid"], inputs.stop_words(spark, data_dir))


def tag_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province and city tags of each event."""
    return tags.single_family(inputs.log(spark, data_dir), tags.region_tags())


def row_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven tag families of each event."""
    return tags.row_tags(*inputs.tag_inputs(spark, data_dir))


def row_tags_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags as the historical tagger emitted them, for parity checks against old profiles."""
    return tags.row_tags_literal(
        inputs.log(spark, data_dir), inputs.dictionary(spark, data_dir), inputs.cells(spark, data_dir)
    )


def request_hour_tags() -> Column:
    """Example user tag family: ``HR`` + the hour of ``requestdate`` when it is well formed."""
    hour = F.regexp_extract(F.coalesce(F.col("requestdate"), F.lit("")), r"^\d{4}-\d{2}-\d{2} (\d{2}):", 1)
    return F.when(
        hour != F.lit(""), F.array(F.struct(F.concat(F.lit("HR"), hour).alias("tag"), F.lit(1).alias("weight")))
    ).otherwise(F.array().cast("array<struct<tag: string, weight: int>>"))


def custom_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-event tags with a user-defined family (request hour) added to the seven built-in ones."""
    return tags.row_tags(*inputs.tag_inputs(spark, data_dir), custom=[request_hour_tags])


def primary_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The primary device key of each event with a device id."""
    log = inputs.log(spark, data_dir)
    return log.where(has_device_id()).select("sessionid", primary_id_column().alias("user_id"))


def all_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All prefixed device ids of each event with a device id."""
    log = inputs.log(spark, data_dir)
    return log.where(has_device_id()).select("sessionid", all_ids_column().alias("ids"))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag counts per primary device key."""
    return profiles.user_profiles(*inputs.tag_inputs(spark, data_dir))


def device_profiles_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Per-device profiles rendered one line per user and saved as a text folder."""
    lines = checkpointed(profiles.profile_lines(profiles.user_profiles(*inputs.tag_inputs(spark, data_dir))))
    write_profiles_text(lines, path or fresh_dir(spark, "device_profiles", data_dir))
    return lines


def approx_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct primary device keys per tag, from sketches."""
    return profiles.approx_tag_reach(*inputs.tag_inputs(spark, data_dir))


def approx_users_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct primary device keys per province and city, from sketches."""
    return profiles.approx_users_by_city(inputs.log(spark, data_dir))


# DuckDB statements of what each job returns (input tables registered as views); the tests run them as specifications.

_SLOT_CODE_SQL = (
    "CASE WHEN adspacetype < 10 THEN 'LC0' || CAST(adspacetype AS VARCHAR) "
    "ELSE 'LC' || CAST(adspacetype AS VARCHAR) END"
)
# Length in UTF-16 units: characters, plus one more for each one outside the basic plane.
_UTF16_LENGTH_SQL = "(length(k) + length(regexp_replace(k, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))"


def _family_sql(key: str, literal: bool = False) -> dict[str, str]:
    """SELECT statements per tag family over ``tagged_rows``, each giving (key, tag, weight)."""
    if literal:
        slot = (
            f"SELECT {key} AS key, 'LC0' || CAST(adspacetype AS VARCHAR) AS tag, 1 AS weight FROM tagged_rows "
            f"WHERE coalesce(adspacetype, 0) BETWEEN 1 AND 9\n"
            f"UNION ALL SELECT {key}, 'LN' || coalesce(adspacetypename, ''), 1 FROM tagged_rows "
            f"WHERE {blank_sql('adspacetypename')}"
        )
        app = (
            f"SELECT {key} AS key, 'APP ' || CASE WHEN coalesce(appname, '') IN ('', ' ') THEN "
            f"(CASE WHEN coalesce(appid, '') = '-1' AND EXISTS (SELECT 1 FROM dictionary WHERE appid = '-1') "
            f"THEN '0' ELSE 'null' END) ELSE coalesce(appname, '') END AS tag, 1 AS weight FROM tagged_rows"
        )
        stop_filter = ""
    else:
        slot = (
            f"SELECT {key} AS key, {_SLOT_CODE_SQL} AS tag, 1 AS weight FROM tagged_rows "
            f"WHERE coalesce(adspacetype, 0) >= 1\n"
            f"UNION ALL SELECT {key}, 'LN' || coalesce(adspacetypename, ''), 1 FROM tagged_rows "
            f"WHERE NOT {blank_sql('adspacetypename')}"
        )
        app = f"SELECT {key} AS key, 'APP ' || filled_appname AS tag, 1 AS weight FROM tagged_rows"
        stop_filter = " AND k NOT IN (SELECT word FROM stop_words)"
    return {
        "slot": slot,
        "app": app,
        "channel": (
            f"SELECT {key} AS key, 'CN' || CAST(coalesce(adplatformproviderid, 0) AS VARCHAR) AS tag, 1 AS weight "
            f"FROM tagged_rows"
        ),
        "device": (
            f"SELECT {key} AS key, CASE coalesce(client, 0) WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' "
            f"WHEN 3 THEN 'D00010003' ELSE 'D00010004' END AS tag, 1 AS weight FROM tagged_rows\n"
            f"UNION ALL SELECT {key}, CASE coalesce(networkmannername, '') WHEN 'Wifi' THEN 'D00020001' "
            f"WHEN '4G' THEN 'D00020002' WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' "
            f"ELSE 'D00020005' END, 1 FROM tagged_rows\n"
            f"UNION ALL SELECT {key}, CASE coalesce(ispname, '') WHEN '移动' THEN 'D00030001' "
            f"WHEN '联通' THEN 'D00030002' WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END, 1 FROM tagged_rows"
        ),
        "keywords": (
            f"SELECT key, 'K' || k AS tag, 1 AS weight FROM ("
            f"SELECT {key} AS key, unnest(string_split(coalesce(keywords, ''), '|')) AS k FROM tagged_rows) "
            f"WHERE {_UTF16_LENGTH_SQL} BETWEEN 3 AND 8{stop_filter}"
        ),
        "region": (
            f"SELECT {key} AS key, 'ZP' || coalesce(provincename, '') AS tag, 1 AS weight FROM tagged_rows\n"
            f"UNION ALL SELECT {key}, 'ZC' || coalesce(cityname, ''), 1 FROM tagged_rows"
        ),
        "area": (
            f"SELECT {key} AS key, '未知区域' AS tag, 0 AS weight FROM tagged_rows WHERE cell IS NULL\n"
            f"UNION ALL SELECT key, a, 1 FROM (SELECT {key} AS key, unnest(cell_area_list) AS a FROM tagged_rows "
            f"WHERE cell IS NOT NULL AND len(coalesce(cell_area_list, [])) > 0)\n"
            f"UNION ALL SELECT {key}, '没有商业圈', 0 FROM tagged_rows "
            f"WHERE cell IS NOT NULL AND len(coalesce(cell_area_list, [])) = 0"
        ),
    }


def tagged_rows_cte(where: str = "TRUE", extra_cols: str = "") -> str:
    """CTEs ending in ``tagged_rows``: log rows with filled app name and cell areas."""
    extra = f", {extra_cols}" if extra_cols else ""
    return f"""{DICTIONARY_CTE}, {CELLS_OF_LOG_CTE}, {CELL_AREAS_CTE},
tagged_rows AS (
  SELECT l.*, {FILLED_APPNAME_SQL} AS filled_appname, c.areas AS cell_area_list{extra}
  FROM log_cells l
  LEFT JOIN dictionary d ON coalesce(l.appid, '') = d.appid
  LEFT JOIN cell_areas c ON l.cell = c.geohash
  WHERE {where}
)"""


def row_tags_sql(key: str = "sessionid", where: str = "TRUE", literal: bool = False, extra_cols: str = "") -> str:
    """``WITH`` body ending in ``all_tags(key, tag, weight)`` over the chosen rows."""
    families = _family_sql(key, literal)
    union = "\nUNION ALL\n".join(f"SELECT * FROM ({sql})" for sql in families.values())
    return f"{tagged_rows_cte(where, extra_cols)},\nall_tags AS (\n{union}\n)"


def _single_family_sql(name: str) -> str:
    return f"WITH {tagged_rows_cte()}\nSELECT key AS sessionid, tag, weight FROM ({_family_sql('sessionid')[name]})"


AD_SLOT_TAGS_SQL = _single_family_sql("slot")
APP_TAGS_SQL = _single_family_sql("app")
CHANNEL_TAGS_SQL = _single_family_sql("channel")
DEVICE_TAGS_SQL = _single_family_sql("device")
KEYWORD_TAGS_SQL = _single_family_sql("keywords")
REGION_TAGS_SQL = _single_family_sql("region")

ROW_TAGS_SQL = f"WITH {row_tags_sql()}\nSELECT key AS sessionid, tag, weight FROM all_tags"

LITERAL_ROW_TAGS_SQL = f"WITH {row_tags_sql(literal=True)}\nSELECT key AS sessionid, tag, weight FROM all_tags"

PRIMARY_USER_ID_SQL = f"SELECT sessionid, {PRIMARY_ID_SQL} AS user_id FROM adlog WHERE {HAS_ID_SQL}"

ALL_USER_IDS_SQL = f"SELECT sessionid, {ALL_IDS_SQL} AS ids FROM adlog WHERE {HAS_ID_SQL}"

USER_PROFILES_SQL = f"""
WITH {row_tags_sql(key='user_key', where=f'({HAS_ID_SQL}) AND {PRIMARY_ID_SQL} IS NOT NULL',
                   extra_cols=f'{PRIMARY_ID_SQL} AS user_key')}
SELECT key AS user_key, tag, count(*)::BIGINT AS cnt FROM all_tags GROUP BY 1, 2"""

DEVICE_PROFILE_LINES_SQL = f"""
WITH profile AS ({USER_PROFILES_SQL})
SELECT user_key, '(' || user_key || ',List(' ||
       string_agg('(' || tag || ',' || CAST(cnt AS VARCHAR) || ')', ', ' ORDER BY tag) || '))' AS line
FROM profile GROUP BY user_key"""
