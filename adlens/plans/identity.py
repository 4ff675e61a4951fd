"""Identity resolution, unified profiles and property-graph jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import identity, profiles
from adlens.operators.graph import connected_components as long_components
from adlens.plans import inputs
from adlens.plans.ingest import store_text_log
from adlens.plans.sql_parts import ALL_IDS_SQL, HAS_ID_SQL
from adlens.plans.tagging import row_tags_sql
from adlens.settings import checkpointed, fresh_dir
from adlens.sources.dictionary import read_dictionary_text, scan_dictionary_text
from adlens.sources.rawlog import read_word_list
from adlens.sources.store import write_day_snapshot
from adlens.tables import read_table


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links from each event's first device id to each of its ids."""
    return identity.identity_edges(inputs.log(spark, data_dir))


def identity_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device id occurrence of each event with its position."""
    return identity.identity_vertices(inputs.log(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device id with the key (smallest id) of its resolved identity."""
    return identity.resolve_identities(inputs.log(spark, data_dir))


def attach_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device id occurrence with the key of its resolved identity."""
    log = inputs.log(spark, data_dir)
    return identity.attach_component(identity.identity_vertices(log), identity.resolve_identities(log))


def identity_component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted ids of each resolved identity."""
    return identity.component_members(identity.resolve_identities(inputs.log(spark, data_dir)))


def identity_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many resolved identities have each size."""
    return identity.component_sizes(identity.resolve_identities(inputs.log(spark, data_dir)))


def unified_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag counts per resolved identity over all events of its linked ids."""
    log, dictionary, stop_words, cells = inputs.tag_inputs(spark, data_dir)
    components = identity.resolve_identities(log)
    return profiles.unified_profiles(log, dictionary, stop_words, cells, components)


def profiles_from_text_files(
    spark: SparkSession, text_dir: str, dictionary_file: str, stop_word_file: str, data_dir: str, path: str
) -> DataFrame:
    """Unified profiles from text files: a folder of raw log lines, the app dictionary and the stop words.

    The typed log is stored at ``path``, which must not exist yet.  Business
    areas come from the cell cache and the geocoder replies of ``data_dir``.
    """
    log = store_text_log(spark, text_dir, path)
    dictionary = scan_dictionary_text(read_dictionary_text(spark, dictionary_file))
    stop_words = read_word_list(spark, stop_word_file)
    components = identity.resolve_identities(log)
    return profiles.unified_profiles(log, dictionary, stop_words, inputs.cells(spark, data_dir), components)


def format_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resolved identity's tag counts rendered as one ``tag:count,...`` string."""
    return profiles.format_profiles(unified_profiles(spark, data_dir))


def tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag, how many resolved identities carry it and how often it occurs."""
    return profiles.tag_reach(unified_profiles(spark, data_dir))


REQUEST_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def unified_profiles_snapshot(
    spark: SparkSession, data_dir: str, day: str | dt.date, path: str | None = None
) -> DataFrame:
    """Store the day's unified profiles in the per-day profile store and return the store.

    The store lives at ``path``, partitioned by day.  A new one, and any run
    without a path, starts from the folder's ``profile_store`` table.  Only the
    ``(user, day)`` cells written are replaced.
    """
    path = path or fresh_dir(spark, "profile_store", data_dir)
    cells = checkpointed(format_profiles(spark, data_dir))
    seed = read_table(spark, data_dir, "profile_store").select("user_key", "tags", "day")
    store = write_day_snapshot(spark, path, cells.select("user_key", "tags"), str(day), seed=seed)
    return store.select("user_key", F.col("day").cast("date").alias("day"), "tags")


def component_key_changes(spark: SparkSession, data_dir: str, day: str | dt.date) -> DataFrame:
    """``(old_key, new_key)``: the resolved key today of each profile key stored before ``day``.

    A profile's key moves when a smaller id joins its component.  ``new_key``
    is null when the log no longer has the old one.
    """
    stored = read_table(spark, data_dir, "profile_store").where(F.col("day") < F.lit(str(day)).cast("date"))
    old = stored.select(F.col("user_key").alias("old_key")).distinct()
    now = connected_components(spark, data_dir).toDF("_id", "new_key")
    return old.join(now, F.col("old_key") == F.col("_id"), "left").select("old_key", "new_key")


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag counts of each user over all stored days, with old profile keys brought to today's."""
    stored = read_table(spark, data_dir, "profile_store").select("user_key", "day", "tags")
    return profiles.profile_history(stored, connected_components(spark, data_dir))


# Members are sorted in chunks of ids that share their bits above this many low bits.
MEMBER_RANGE_BITS = 20


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "graph_vertices"), read_table(spark, data_dir, "graph_edges")


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the property graph, labelled by their smallest vertex id."""
    vertices, edges = _graph(spark, data_dir)
    return long_components(edges, vertices)


def graph_component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex payloads of each component, sorted by id; edge-only ids are not members."""
    vertices, edges = _graph(spark, data_dir)
    labels = long_components(edges, vertices)
    # Members are sorted in id-range chunks across tasks, then concatenated per component.
    chunks = (
        vertices.join(labels, "id")
        .groupBy("component", F.shiftright(F.col("id"), MEMBER_RANGE_BITS).alias("_range"))
        .agg(F.array_sort(F.collect_list(F.struct("id", "name", "age"))).alias("_rows"))
    )
    return chunks.groupBy("component").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("_range", "_rows"))), lambda c: c["_rows"])).alias(
            "members"
        )
    )


# DuckDB statements of what each job returns (input tables registered as views); the tests run them as specifications.

IDENTITY_ROWS_CTE = f"""
id_rows AS (SELECT sessionid, {ALL_IDS_SQL} AS ids FROM adlog WHERE {HAS_ID_SQL})"""

IDENTITY_EDGES_SQL = f"""
WITH {IDENTITY_ROWS_CTE}
SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM id_rows"""

IDENTITY_VERTICES_SQL = f"""
WITH {IDENTITY_ROWS_CTE}
SELECT sessionid, (i - 1)::INTEGER AS pos, ids[i] AS id, i = 1 AS is_first
FROM id_rows, range(1, len(ids) + 1) r(i)"""


def components_cte(edges_sql: str) -> str:
    """CTEs ending in ``components(id, component)``: smallest reachable vertex by label propagation."""
    return f"""
graph_edges_in AS ({edges_sql}),
undirected AS (SELECT src AS a, dst AS b FROM graph_edges_in UNION SELECT dst, src FROM graph_edges_in),
components(id, component) USING KEY (id) AS (
  SELECT a, a FROM undirected GROUP BY a
  UNION
  SELECT u.b, min(c.component) FROM components c JOIN undirected u ON c.id = u.a
  GROUP BY u.b
  HAVING min(c.component) < (SELECT r.component FROM recurring.components r WHERE r.id = u.b)
)"""


IDENTITY_COMPONENTS_CTE = f"""{IDENTITY_ROWS_CTE},
{components_cte('SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM id_rows')}"""

CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {IDENTITY_COMPONENTS_CTE}
SELECT id, component FROM components"""

ATTACH_COMPONENT_SQL = f"""
WITH RECURSIVE {IDENTITY_COMPONENTS_CTE}
SELECT v.sessionid, (v.i - 1)::INTEGER AS pos, v.ids[v.i] AS id, v.i = 1 AS is_first, c.component
FROM (SELECT sessionid, ids, i FROM id_rows, range(1, len(ids) + 1) r(i)) v
JOIN components c ON c.id = v.ids[v.i]"""

COMPONENT_MEMBERS_SQL = f"""
WITH RECURSIVE {IDENTITY_COMPONENTS_CTE}
SELECT component AS user_key, list_sort(list(id)) AS members, count(*)::BIGINT AS size
FROM components GROUP BY component"""

COMPONENT_SIZES_SQL = f"""
WITH RECURSIVE {IDENTITY_COMPONENTS_CTE},
sizes AS (SELECT component, count(*)::BIGINT AS size FROM components GROUP BY component)
SELECT size, count(*)::BIGINT AS components, (size * count(*))::BIGINT AS ids FROM sizes GROUP BY size"""

_UNIFIED_CTE = f"""{IDENTITY_COMPONENTS_CTE},
{row_tags_sql(key='first_id', where=HAS_ID_SQL, extra_cols=f'({ALL_IDS_SQL}) AS row_ids, ({ALL_IDS_SQL})[1] AS first_id')},
id_tags AS (SELECT first_id AS key, unnest(row_ids) AS tag, 0 AS weight FROM tagged_rows),
every_tag AS (SELECT * FROM all_tags UNION ALL SELECT * FROM id_tags),
unified AS (
  SELECT c.component AS user_key, t.tag, count(*)::BIGINT AS cnt
  FROM every_tag t JOIN components c ON c.id = t.key GROUP BY 1, 2
)"""

UNIFIED_PROFILES_SQL = f"""
WITH RECURSIVE {_UNIFIED_CTE}
SELECT user_key, tag, cnt FROM unified"""

FORMATTED_PROFILES_SQL = f"""
WITH RECURSIVE {_UNIFIED_CTE}
SELECT user_key, string_agg(tag || ':' || CAST(cnt AS VARCHAR), ',' ORDER BY tag) AS tags
FROM unified GROUP BY user_key"""

TAG_REACH_SQL = f"""
WITH RECURSIVE {_UNIFIED_CTE}
SELECT tag, count(*)::BIGINT AS users, sum(cnt)::BIGINT AS occurrences FROM unified GROUP BY tag"""

_SNAPSHOT_DAY_SQL = (
    "(SELECT max(CAST(TRY_STRPTIME(requestdate, '%Y-%m-%d %H:%M:%S') AS DATE)) FROM adlog)"
)

PROFILE_SNAPSHOT_SQL = f"""
WITH RECURSIVE {_UNIFIED_CTE},
new_cells AS (
  SELECT user_key, {_SNAPSHOT_DAY_SQL} AS day,
         string_agg(tag || ':' || CAST(cnt AS VARCHAR), ',' ORDER BY tag) AS tags
  FROM unified GROUP BY user_key
)
SELECT user_key, day, tags FROM new_cells
UNION ALL
SELECT user_key, day, tags FROM profile_store s
WHERE NOT (s.day = {_SNAPSHOT_DAY_SQL} AND s.user_key IN (SELECT user_key FROM new_cells))"""

PROFILE_HISTORY_SQL = rf"""
WITH RECURSIVE {IDENTITY_COMPONENTS_CTE},
entries AS (
  SELECT coalesce(c.component, s.user_key) AS user_key, s.day,
         unnest(regexp_extract_all(s.tags, '(?s)(.*?):([0-9]{{1,18}})(?:,|\z)', 1)) AS tag,
         unnest(regexp_extract_all(s.tags, '(?s)(.*?):([0-9]{{1,18}})(?:,|\z)', 2)) AS cnt
  FROM profile_store s LEFT JOIN components c ON c.id = s.user_key
)
SELECT user_key, tag, sum(CAST(cnt AS BIGINT))::BIGINT AS cnt, min(day) AS first_day, max(day) AS last_day
FROM entries GROUP BY 1, 2"""

_GRAPH_COMPONENTS_CTE = components_cte(
    "SELECT src, dst FROM graph_edges UNION ALL SELECT id, id FROM graph_vertices"
)

GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE {_GRAPH_COMPONENTS_CTE}
SELECT id, component FROM components"""

GRAPH_COMPONENT_MEMBERS_SQL = f"""
WITH RECURSIVE {_GRAPH_COMPONENTS_CTE}
SELECT c.component, list({{'id': v.id, 'name': v.name, 'age': v.age}} ORDER BY v.id) AS members
FROM graph_vertices v JOIN components c ON c.id = v.id GROUP BY c.component"""
