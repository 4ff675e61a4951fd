"""Report jobs: ad-funnel reports and region counts, with their database and file sinks.

Each sink job computes its report once, checkpoints the (small) result in the
shared folder, writes it, and returns the checkpointed rows, so the log is
scanned a single time even though the rows are both stored and returned.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.funnel import measure_sums
from adlens.operators import funnel as fn
from adlens.operators.regions import region_counts, region_counts_raw, region_ranking
from adlens.plans import inputs
from adlens.plans.sql_parts import DICTIONARY_CTE, FILLED_APPNAME_SQL, FUNNEL_MEASURES_SQL, MEASURE_NAMES_SQL
from adlens.settings import checkpointed, output_dir
from adlens.sources.files import read_partitioned_json, write_partitioned_json, write_report_json
from adlens.sources.jdbc import DERBY_PROPERTIES, embedded_derby_url, scan_jdbc, write_report_jdbc

# Target tables of the funnel reports.
CITY_TABLE = "locationinfo"
CARRIER_TABLE = "OperatorsNameInfo"
NETWORK_TABLE = "NetworkMannerNameInfo"
DEVICE_TABLE = "DeviceNameInfo"
OS_TABLE = "ClientNameInfo"
APP_TABLE = "AppNameInfo"
REGION_TABLE = "region_counts"


def report_database(spark: SparkSession) -> tuple[str, dict[str, str]]:
    """JDBC URL and properties of the report database.

    ``adlens.jdbc.url`` names a database server; without it reports go to an
    embedded Derby database under the output folder, one per Spark
    application: it is visible to this Spark process only, and processes
    running side by side never contend for its lock.
    """
    url = spark.conf.get("adlens.jdbc.url", None)
    if url:
        props = {}
        for key in ("user", "password", "driver"):
            value = spark.conf.get(f"adlens.jdbc.{key}", None)
            if value:
                props[key] = value
        return url, props
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("set adlens.jdbc.url: on a cluster, each executor would write to a database of its own")
    folder = f"{output_dir(spark, 'report_db')}/{spark.sparkContext.applicationId}"
    spark.sparkContext._jvm.java.lang.System.setProperty("derby.stream.error.file", f"{folder}.log")
    return embedded_derby_url(folder), dict(DERBY_PROPERTIES)


def store_report(spark: SparkSession, report: DataFrame, table: str) -> DataFrame:
    """Checkpoint ``report``, append it to ``table`` and return the stored rows."""
    rows = checkpointed(report)
    url, props = report_database(spark)
    write_report_jdbc(rows, url, table, props)
    return rows


def city_funnel_report(spark: SparkSession, data_dir: str, show_rollup: bool = True) -> DataFrame:
    """Funnel per province and city, appended to ``locationinfo``.

    The province roll-up is summed from the stored city rows and shown.
    """
    rows = store_report(spark, fn.funnel_by_city(inputs.log(spark, data_dir)), CITY_TABLE)
    if show_rollup:
        print("province roll-up", file=sys.stderr)
        for row in rows.groupBy("provincename").agg(*measure_sums()).orderBy("provincename").toLocalIterator():
            print(*row, sep="\t", file=sys.stderr)
    return rows


def funnel_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per province: the city report summed over each province's cities."""
    return fn.funnel_by_province(inputs.log(spark, data_dir))


def funnel_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """City, province and grand-total funnel rows from one scan, tagged by ``level``."""
    return fn.funnel_region_rollup(inputs.log(spark, data_dir))


def carrier_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per carrier name as logged, appended to ``OperatorsNameInfo``."""
    return store_report(spark, fn.funnel_by_carrier(inputs.log(spark, data_dir)), CARRIER_TABLE)


def network_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per network type name as logged (case kept), appended to ``NetworkMannerNameInfo``."""
    return store_report(spark, fn.funnel_by_network(inputs.log(spark, data_dir)), NETWORK_TABLE)


def device_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per device kind (phone, tablet, other), appended to ``DeviceNameInfo``."""
    return store_report(spark, fn.funnel_by_device(inputs.log(spark, data_dir)), DEVICE_TABLE)


def os_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per operating system label, appended to ``ClientNameInfo``."""
    return store_report(spark, fn.funnel_by_os(inputs.log(spark, data_dir)), OS_TABLE)


def app_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per app name after filling blank names from the dictionary, appended to ``AppNameInfo``."""
    report = fn.funnel_by_app(inputs.log(spark, data_dir), inputs.dictionary(spark, data_dir))
    return store_report(spark, report, APP_TABLE)


def funnel_by_appid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per logged app id, before any name lookup."""
    return fn.funnel_by_appid(inputs.log(spark, data_dir))


def funnel_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per hour of the day of the request, for planning by daypart."""
    return fn.funnel_by_hour(inputs.log(spark, data_dir))


def funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per ad platform provider id."""
    return fn.funnel_by_channel(inputs.log(spark, data_dir))


def funnel_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city, carrier, network, device, OS and app reports as one long table from one scan."""
    return fn.funnel_all_reports(inputs.log(spark, data_dir), inputs.dictionary(spark, data_dir))


def region_counts_json_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rows per province and city, ranked, appended as one JSON-lines file per run."""
    ranked = checkpointed(region_ranking(region_counts(inputs.log(spark, data_dir))))
    write_report_json(ranked, path or output_dir(spark, "region_counts_json", data_dir))
    return ranked


def region_counts_jdbc_report(spark: SparkSession, data_dir: str, table: str = REGION_TABLE) -> DataFrame:
    """Rows per province and city, appended to a database table."""
    return store_report(spark, region_counts(inputs.log(spark, data_dir)), table)


REGION_SCHEMA = T.StructType(
    [
        T.StructField("ct", T.LongType()),
        T.StructField("provincename", T.StringType()),
        T.StructField("cityname", T.StringType()),
    ]
)


def region_counts_partitioned_report(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Raw-line counts per province and city, appended as JSON partitioned by both names."""
    counts = checkpointed(region_counts_raw(inputs.raw_lines(spark, data_dir)))
    write_partitioned_json(
        counts, path or output_dir(spark, "region_counts_partitioned", data_dir), ["provincename", "cityname"]
    )
    return counts


def read_region_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read partitioned region counts back, empty names restored to ``''``."""
    return read_partitioned_json(spark, path, REGION_SCHEMA, ["provincename", "cityname"])


def report_table_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append region counts to a new table, then read the whole table back through JDBC."""
    table = "region_counts_" + uuid.uuid4().hex[:12]
    region_counts_jdbc_report(spark, data_dir, table)
    url, props = report_database(spark)
    stored = scan_jdbc(spark, url, table, props, split_by="ct")
    return stored.select(
        F.col("ct").cast("bigint").alias("ct"),
        F.col("provincename").cast("string").alias("provincename"),
        F.col("cityname").cast("string").alias("cityname"),
    )



# DuckDB statements of what each report returns (input tables registered as views); the tests run them as specifications.

CITY_FUNNEL_SQL = f"""
SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname, {FUNNEL_MEASURES_SQL}
FROM adlog GROUP BY 1, 2"""

PROVINCE_FUNNEL_SQL = f"""
SELECT coalesce(provincename, '') AS provincename, {FUNNEL_MEASURES_SQL}
FROM adlog GROUP BY 1"""

REGION_ROLLUP_FUNNEL_SQL = f"""
WITH city AS ({CITY_FUNNEL_SQL})
SELECT 'city' AS level, provincename, cityname, {MEASURE_NAMES_SQL} FROM city
UNION ALL
SELECT 'province', provincename, NULL, sum(raw_requests)::BIGINT, sum(valid_requests)::BIGINT,
       sum(ad_requests)::BIGINT, sum(impressions)::BIGINT, sum(clicks)::BIGINT, sum(bids)::BIGINT,
       sum(wins)::BIGINT, sum(win_spend)::DOUBLE, sum(ad_payment)::DOUBLE
FROM city GROUP BY provincename
UNION ALL
SELECT 'all', NULL, NULL, sum(raw_requests)::BIGINT, sum(valid_requests)::BIGINT,
       sum(ad_requests)::BIGINT, sum(impressions)::BIGINT, sum(clicks)::BIGINT, sum(bids)::BIGINT,
       sum(wins)::BIGINT, sum(win_spend)::DOUBLE, sum(ad_payment)::DOUBLE
FROM city"""

CARRIER_FUNNEL_SQL = f"""
SELECT coalesce(ispname, '') AS ispname, {FUNNEL_MEASURES_SQL} FROM adlog GROUP BY 1"""

NETWORK_FUNNEL_SQL = f"""
SELECT coalesce(networkmannername, '') AS networkmannername, {FUNNEL_MEASURES_SQL} FROM adlog GROUP BY 1"""

DEVICE_LABEL_SQL = "CASE coalesce(devicetype, 0) WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END"
OS_LABEL_SQL = "CASE coalesce(client, 0) WHEN 1 THEN 'android' WHEN 2 THEN 'ios' WHEN 3 THEN 'wp' ELSE '其他' END"

DEVICE_FUNNEL_SQL = f"""
SELECT {DEVICE_LABEL_SQL} AS device, {FUNNEL_MEASURES_SQL} FROM adlog GROUP BY 1"""

OS_FUNNEL_SQL = f"""
SELECT {OS_LABEL_SQL} AS os, {FUNNEL_MEASURES_SQL} FROM adlog GROUP BY 1"""

APPID_FUNNEL_SQL = f"""
SELECT coalesce(appid, '') AS appid, {FUNNEL_MEASURES_SQL} FROM adlog GROUP BY 1"""

CHANNEL_FUNNEL_SQL = f"""
SELECT coalesce(adplatformproviderid, 0) AS adplatformproviderid, {FUNNEL_MEASURES_SQL} FROM adlog GROUP BY 1"""

APP_FUNNEL_SQL = f"""
WITH {DICTIONARY_CTE},
filled AS (
  SELECT l.* REPLACE ({FILLED_APPNAME_SQL} AS appname)
  FROM adlog l LEFT JOIN dictionary d ON coalesce(l.appid, '') = d.appid
)
SELECT appname, {FUNNEL_MEASURES_SQL} FROM filled GROUP BY 1"""

ALL_FUNNELS_SQL = f"""
WITH {DICTIONARY_CTE},
filled AS (
  SELECT l.* REPLACE ({FILLED_APPNAME_SQL} AS appname)
  FROM adlog l LEFT JOIN dictionary d ON coalesce(l.appid, '') = d.appid
)
SELECT 'city' AS dimension, coalesce(provincename, '') AS key, coalesce(cityname, '') AS subkey,
       {FUNNEL_MEASURES_SQL} FROM filled GROUP BY 1, 2, 3
UNION ALL SELECT 'carrier', coalesce(ispname, ''), NULL, {FUNNEL_MEASURES_SQL} FROM filled GROUP BY 1, 2, 3
UNION ALL SELECT 'network', coalesce(networkmannername, ''), NULL, {FUNNEL_MEASURES_SQL}
  FROM filled GROUP BY 1, 2, 3
UNION ALL SELECT 'device', {DEVICE_LABEL_SQL}, NULL, {FUNNEL_MEASURES_SQL} FROM filled GROUP BY 1, 2, 3
UNION ALL SELECT 'os', {OS_LABEL_SQL}, NULL, {FUNNEL_MEASURES_SQL} FROM filled GROUP BY 1, 2, 3
UNION ALL SELECT 'app', appname, NULL, {FUNNEL_MEASURES_SQL} FROM filled GROUP BY 1, 2, 3"""

REGION_COUNTS_SQL = """
SELECT count(*)::BIGINT AS ct, coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname
FROM adlog GROUP BY 2, 3 ORDER BY ct DESC, provincename, cityname"""

RAW_REGION_COUNTS_SQL = """
WITH fields AS (SELECT string_split(coalesce(line, ''), ',') AS f FROM adlog_text)
SELECT count(*)::BIGINT AS ct, f[25] AS provincename, f[26] AS cityname
FROM fields WHERE len(f) >= 85 GROUP BY 2, 3"""
