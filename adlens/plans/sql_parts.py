"""Shared pieces of the DuckDB statements that specify what each job returns.

The statements run over the input tables registered as views under their
table names.  They are written independently of the Spark operators
and serve as executable specifications in the test suite.
"""

from __future__ import annotations

from adlens.functions.geohash import BASE32, MAX_LATITUDE, MAX_LONGITUDE, MIN_LATITUDE, MIN_LONGITUDE
from adlens.functions.ids import ALL_IDS_ORDER, PRIMARY_ORDER

# Java's whitespace characters, as an RE2 character class.
JAVA_WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}]"
)


def blank_sql(expr: str) -> str:
    """DuckDB test for empty or Java-whitespace-only text."""
    return f"regexp_full_match(coalesce({expr}, ''), '{JAVA_WHITESPACE_CLASS}*')"


def _flag(name: str) -> str:
    return f"coalesce({name}, 0)"


WON_SQL = (
    f"{_flag('iseffective')} = 1 AND {_flag('isbilling')} = 1 "
    f"AND {_flag('isbid')} <> 1 AND {_flag('iswin')} = 1"
)

FUNNEL_MEASURES_SQL = f"""
  sum(CASE WHEN {_flag('requestmode')} = 1 AND {_flag('processnode')} IN (1, 2, 3) THEN 1 ELSE 0 END)::BIGINT AS raw_requests,
  sum(CASE WHEN {_flag('requestmode')} = 1 AND {_flag('processnode')} IN (2, 3) THEN 1 ELSE 0 END)::BIGINT AS valid_requests,
  sum(CASE WHEN {_flag('requestmode')} = 1 AND {_flag('processnode')} = 3 THEN 1 ELSE 0 END)::BIGINT AS ad_requests,
  sum(CASE WHEN {_flag('requestmode')} = 2 AND {_flag('iseffective')} = 1 THEN 1 ELSE 0 END)::BIGINT AS impressions,
  sum(CASE WHEN {_flag('requestmode')} = 3 AND {_flag('iseffective')} = 1 THEN 1 ELSE 0 END)::BIGINT AS clicks,
  sum(CASE WHEN {_flag('iseffective')} = 1 AND {_flag('isbilling')} = 1 AND {_flag('isbid')} = 1
      THEN 1 ELSE 0 END)::BIGINT AS bids,
  sum(CASE WHEN {WON_SQL} AND {_flag('adorderid')} <> 0 THEN 1 ELSE 0 END)::BIGINT AS wins,
  sum(CASE WHEN {WON_SQL} THEN coalesce(winprice, 0) / 1000.0 ELSE 0 END)::DOUBLE AS win_spend,
  sum(CASE WHEN {WON_SQL} THEN coalesce(adpayment, 0) / 1000.0 ELSE 0 END)::DOUBLE AS ad_payment"""

MEASURE_NAMES_SQL = (
    "raw_requests, valid_requests, ad_requests, impressions, clicks, bids, wins, win_spend, ad_payment"
)

# The app dictionary from the text export: last line per id wins.
DICTIONARY_CTE = """
dict_lines AS (
  SELECT line_no, substr(coalesce(line, ''), 2, length(coalesce(line, '')) - 2) AS body
  FROM app_dict_text WHERE length(coalesce(line, '')) >= 2
),
dict_parts AS (
  SELECT line_no,
         CASE WHEN regexp_replace(body, ',+$', '') = '' AND body <> '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(body, ',+$', ''), ',') END AS parts
  FROM dict_lines
),
dictionary AS (
  SELECT appid, arg_max(appname, line_no) AS appname FROM (
    SELECT line_no,
           CASE WHEN len(parts) = 2 THEN parts[1] ELSE '-1' END AS appid,
           CASE WHEN len(parts) = 2 THEN parts[2] ELSE '0' END AS appname
    FROM dict_parts) GROUP BY appid
)"""

FILLED_APPNAME_SQL = (
    "CASE WHEN coalesce(l.appname, '') IN ('', ' ') THEN coalesce(d.appname, '0') "
    "ELSE coalesce(l.appname, '') END"
)


def _scheme(order: list[tuple[str, str]]) -> list[tuple[str, str]]:
    return (
        list(order)
        + [(c + "md5", p + "M") for c, p in order]
        + [(c + "sha1", p + "S") for c, p in order]
    )


ID_COLUMN_NAMES = [c for c, _ in _scheme(PRIMARY_ORDER)]

HAS_ID_SQL = " OR ".join(f"coalesce({c}, '') <> ''" for c in ID_COLUMN_NAMES)

PRIMARY_ID_SQL = "coalesce(" + ", ".join(
    f"CASE WHEN NOT {blank_sql(c)} THEN '{p}: ' || {c} END" for c, p in _scheme(PRIMARY_ORDER)
) + ")"

ALL_IDS_SQL = "list_filter([" + ", ".join(
    f"CASE WHEN coalesce({c}, '') <> '' THEN '{p}' || {c} END" for c, p in _scheme(ALL_IDS_ORDER)
) + "], lambda x: x IS NOT NULL)"


def lenient_double_sql(expr: str) -> str:
    """DuckDB lenient number: trimmed, unparsable text gives 0.0."""
    return f"coalesce(TRY_CAST(trim(coalesce({expr}, '')) AS DOUBLE), 0.0)"


def _scaled_sql(value: str, low: float, span: float, bits: int) -> str:
    top = (1 << bits) - 1
    return f"least(greatest(CAST(floor(({value} - ({low})) / {span} * {float(1 << bits)}) AS BIGINT), 0), {top})"


def geohash_sql(lat: str, lon: str, precision: int = 8) -> str:
    """DuckDB expression of the standard geohash of ``(lat, lon)``."""
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    x = _scaled_sql(lon, -180.0, 360.0, lon_bits)
    y = _scaled_sql(lat, -90.0, 180.0, lat_bits)
    chars = []
    for c in range(precision):
        terms = []
        for i in range(5):
            k = 5 * c + i
            src, width = (x, lon_bits) if k % 2 == 0 else (y, lat_bits)
            terms.append(f"(((({src}) >> {width - 1 - k // 2}) & 1) << {4 - i})")
        chars.append(f"substr('{BASE32}', CAST(({' + '.join(terms)}) AS INTEGER) + 1, 1)")
    return " || ".join(chars)


# Log rows with their geohash cell (null out of the service area).
CELLS_OF_LOG_CTE = f"""
log_points AS (
  SELECT *, {lenient_double_sql('long')} AS lon_d, {lenient_double_sql('lat')} AS lat_d FROM adlog
),
log_cells AS (
  SELECT *, CASE WHEN lon_d BETWEEN {MIN_LONGITUDE} AND {MAX_LONGITUDE}
                  AND lat_d BETWEEN {MIN_LATITUDE} AND {MAX_LATITUDE}
                 THEN {geohash_sql('lat_d', 'lon_d')} END AS cell
  FROM log_points
)"""

# Usable geocoder replies and the business areas of each.
USABLE_REPLIES_CTE = r"""
usable_replies AS (
  SELECT geohash, fetched_at, body FROM geo_replies
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND regexp_full_match(coalesce(json_extract_string(body, '$.status'), ''), '[+-]?0*[1-9][0-9]*')
    AND json_type(body, '$.regeocode') = 'OBJECT'
    AND len(json_keys(body, '$.regeocode')) > 0
),
reply_areas AS (
  SELECT geohash, fetched_at,
         coalesce(list_filter(
           list_transform(
             coalesce(json_extract(body, '$.regeocode.addressComponent.businessAreas[*]'), []::JSON[]),
             lambda x: CASE WHEN json_type(x) = 'OBJECT' AND json_type(x, '$.name') = 'VARCHAR'
                       THEN json_extract_string(x, '$.name') END),
           lambda n: n IS NOT NULL AND n <> ''), []::VARCHAR[]) AS areas
  FROM usable_replies
)"""

# Resolved cells: cached areas, else the latest usable reply's areas.
CELL_AREAS_CTE = f"""{USABLE_REPLIES_CTE},
latest_reply AS (
  SELECT geohash, arg_max(areas, fetched_at) AS areas FROM reply_areas GROUP BY geohash
),
cell_areas AS (
  SELECT geohash, areas FROM geo_cache
  UNION ALL
  SELECT r.geohash, r.areas FROM latest_reply r
  WHERE r.geohash NOT IN (SELECT geohash FROM geo_cache)
)"""

JSON_TEXT_FIELD = (
    "CASE json_type(e, '$.{f}') WHEN 'VARCHAR' THEN json_extract_string(e, '$.{f}') "
    "WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.{f}')::VARCHAR END"
)

POIS_CTE = f"""{USABLE_REPLIES_CTE},
poi_elements AS (
  SELECT geohash, fetched_at, unnest(json_extract(body, '$.regeocode.pois[*]')) AS e FROM usable_replies
),
pois AS (
  SELECT geohash, fetched_at,
         {JSON_TEXT_FIELD.format(f='name')} AS name,
         {JSON_TEXT_FIELD.format(f='businessarea')} AS businessarea,
         {JSON_TEXT_FIELD.format(f='type')} AS type
  FROM poi_elements WHERE json_type(e) = 'OBJECT'
)"""
