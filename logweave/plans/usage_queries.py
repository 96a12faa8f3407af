"""Queries on the use of the proxy, over the log and the sessions built from it.

Each function takes a Spark session and the folder of stored tables and
returns a DataFrame; the ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import forecast, usage
from logweave.plans import sql_chain as S
from logweave.plans.run import LogRun


def shared_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """User labels in use from several source addresses within a minute, which points to shared or leaked access."""
    run = LogRun(spark, folder)
    return usage.shared_accounts(run.raw_hits, tasks=run.tasks)


SHARED_ACCOUNTS_SQL = f"""
WITH {S.LINES},
seen AS (SELECT email, src_ip, datetime AS t FROM hits WHERE {S.is_ip('src_ip')}),
counted AS (
  SELECT email, t, list_unique(list(src_ip) OVER (
           PARTITION BY email ORDER BY t RANGE BETWEEN INTERVAL 60 SECOND PRECEDING AND CURRENT ROW)) AS n
  FROM seen),
peaks AS (SELECT email, max(n) AS peak_addresses FROM counted GROUP BY email HAVING max(n) >= 2)
SELECT p.email, CAST(any_value(p.peak_addresses) AS BIGINT) AS peak_addresses,
       (SELECT min(t) FROM counted c WHERE c.email = p.email AND c.n = any_value(p.peak_addresses)) AS peak_at,
       count(DISTINCT s.src_ip) AS addresses, count(*) AS hits
FROM peaks p JOIN seen s ON s.email = p.email GROUP BY p.email"""


def user_online_time(spark: SparkSession, folder: str) -> DataFrame:
    """How long each user was online per day, simultaneous sessions to several destinations counted once."""
    return usage.user_online_time(LogRun(spark, folder).kept)


USER_ONLINE_TIME_SQL = S.with_chain("""
, days AS (
  SELECT email, session_start, session_end,
         unnest(generate_series(date_trunc('day', session_start), session_end, INTERVAL 1 DAY)) AS day FROM kept),
parts AS (
  SELECT email, CAST(day AS DATE) AS day, greatest(session_start, day) AS a, least(session_end, day + INTERVAL 1 DAY) AS b
  FROM days),
starts AS (
  SELECT *, CAST(coalesce(a > max(b) OVER (PARTITION BY email, day ORDER BY a, b
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS INT) AS new
  FROM parts WHERE b > a),
runs AS (SELECT *, sum(new) OVER (PARTITION BY email, day ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS run FROM starts),
periods AS (
  SELECT email, day, date_diff('microsecond', min(a), max(b)) AS online, sum(date_diff('microsecond', a, b)) AS busy
  FROM runs GROUP BY email, day, run)
SELECT email, day, sum(online) / 1e6 AS online_seconds, sum(busy) / 1e6 AS session_seconds, count(*) AS periods
FROM periods GROUP BY email, day""".lstrip())


def background_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Destinations contacted at regular intervals, as automated traffic is: candidates for the blocklist."""
    return usage.background_candidates(LogRun(spark, folder).all_sessions)


BACKGROUND_CANDIDATES_SQL = S.with_chain("""
, pauses AS (
  SELECT email, clear_names, date_diff('microsecond', lag(session_start) OVER (
           PARTITION BY email, clear_names ORDER BY session_start), session_start) AS pause
  FROM all_sessions),
pairs AS (
  SELECT email, clear_names, list_sort(list(pause)) AS p FROM pauses WHERE pause IS NOT NULL
  GROUP BY email, clear_names HAVING count(*) >= 5),
counted AS (
  SELECT clear_names, len(p) AS n, len(list_filter(p, lambda x: abs(x - p[(len(p) + 1) // 2]) * 10 <= p[(len(p) + 1) // 2])) AS r
  FROM pairs)
SELECT clear_names, count(*) AS users, CAST(sum(n) AS BIGINT) AS pauses, CAST(sum(r) AS BIGINT) AS regular,
       sum(r) / sum(n) AS regular_share
FROM counted GROUP BY clear_names""".lstrip())


def embedded_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Destinations contacted mostly right after another one, as embedded trackers are: candidates for the blocklist."""
    return usage.embedded_destinations(LogRun(spark, folder).all_sessions)


EMBEDDED_DESTINATIONS_SQL = S.with_chain("""
, leads AS (
  SELECT DISTINCT b.email, b.clear_names, b.session_start, a.clear_names AS leader
  FROM all_sessions b JOIN all_sessions a
    ON a.email = b.email AND a.clear_names <> b.clear_names AND a.session_start < b.session_start
   AND a.session_start >= b.session_start - INTERVAL 5 SECOND),
led AS (SELECT clear_names, count(*) AS led FROM (SELECT DISTINCT email, clear_names, session_start FROM leads) GROUP BY clear_names),
leaders AS (
  SELECT clear_names, leader, count(*) AS n, row_number() OVER (PARTITION BY clear_names ORDER BY count(*) DESC, leader) AS place
  FROM leads GROUP BY clear_names, leader),
totals AS (SELECT clear_names, count(*) AS sessions, count(DISTINCT email) AS users FROM all_sessions GROUP BY clear_names)
SELECT t.clear_names, t.sessions, t.users, coalesce(l.led, 0) AS led, coalesce(l.led, 0) / t.sessions AS led_share,
       m.leader, coalesce(m.n, 0) AS leader_sessions
FROM totals t LEFT JOIN led l ON l.clear_names = t.clear_names
              LEFT JOIN leaders m ON m.clear_names = t.clear_names AND m.place = 1""".lstrip())


def rejected_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Source addresses whose connections the proxy rejects, with their accepted traffic, to tell probes from bad settings."""
    return usage.rejected_sources(LogRun(spark, folder).inputs.log)


REJECTED_SOURCES_SQL = f"""
WITH {S.LINES},
addresses AS (
  SELECT *, list_filter(string_split(t[4], ':'), lambda x: {S.is_ip('x')})[1] AS src_ip,
         len(t) >= 9 AND list_contains(t, 'accepted') AS ok FROM tok),
rejected AS (
  SELECT src_ip, node, CASE WHEN regexp_full_match(t[1], '{S.DATE}') AND regexp_full_match(t[2], '{S.TIME}')
                            THEN try_cast(replace(t[1], '/', '-') || ' ' || t[2] AS TIMESTAMP) END AS time
  FROM addresses WHERE src_ip IS NOT NULL AND list_contains(t, 'rejected') AND NOT ok),
accepted AS (SELECT src_ip, count(*) AS n, count(DISTINCT t[len(t)]) AS users FROM addresses WHERE ok GROUP BY src_ip)
SELECT r.src_ip, count(*) AS rejected, count(DISTINCT r.node) AS nodes, min(r.time) AS first_rejected, max(r.time) AS last_rejected,
       coalesce(any_value(a.n), 0) AS accepted, coalesce(any_value(a.users), 0) AS users
FROM rejected r LEFT JOIN accepted a ON a.src_ip = r.src_ip GROUP BY r.src_ip"""


def route_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Which inbound and outbound routes of the proxy carry the traffic, connections routed to a block included."""
    return usage.route_traffic(LogRun(spark, folder).inputs.log)


ROUTE_TRAFFIC_SQL = f"""
WITH {S.LINES},
tags AS (
  SELECT h.email, h.domain, regexp_extract(array_to_string(t.t[7:], ' '), '(^| )(\\[([^ ]* )*?[^ ]*\\])( |$)', 2) AS tag
  FROM hits h JOIN tok t ON t.line_id = h.line_id),
routes AS (SELECT email, domain, CASE WHEN tag <> '' THEN tag[2:-2] END AS route FROM tags)
SELECT CASE WHEN contains(route, ' >> ') THEN route[1:strpos(route, ' >> ') - 1] ELSE route END AS inbound,
       CASE WHEN contains(route, ' >> ') THEN route[strpos(route, ' >> ') + 4:] END AS outbound,
       count(*) AS hits, count(DISTINCT email) AS users, count(DISTINCT domain) AS destinations
FROM routes GROUP BY 1, 2"""


def usage_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a user's traffic far exceeds the usual level, with the addresses it came from."""
    return usage.usage_jumps(LogRun(spark, folder).raw_hits)


USAGE_JUMPS_SQL = f"""
WITH {S.LINES},
seen AS (SELECT email, CAST(datetime AS DATE) AS day, src_ip, {S.is_ip('src_ip')} AS ip FROM hits),
days AS (SELECT email, day, count(*) AS hits, count(DISTINCT src_ip) FILTER (ip) AS addresses FROM seen GROUP BY 1, 2),
usual AS (
  SELECT d.email, d.day, list_sort(list(b.hits)) AS h
  FROM days d JOIN days b ON b.email = d.email AND b.day BETWEEN d.day - 28 AND d.day - 1 GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT d.email, d.day, d.hits, h[(len(h) + 1) // 2] AS usual, d.addresses,
       (SELECT count(*) FROM (SELECT src_ip, min(day) AS first FROM seen s WHERE s.email = d.email AND ip GROUP BY src_ip)
        WHERE first = d.day) AS new_addresses
FROM days d JOIN usual u ON u.email = d.email AND u.day = d.day
WHERE d.hits >= 3 * h[(len(h) + 1) // 2]"""


def load_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The expected hourly load of the coming week, and of the last full week beside its real load, to plan capacity."""
    return forecast.load_forecast(LogRun(spark, folder).raw_hits)


LOAD_FORECAST_SQL = f"""
WITH {S.LINES},
seen AS (SELECT datetime, CAST(datetime AS DATE) AS day FROM hits),
span AS (SELECT min(day) AS since, max(day) AS today FROM seen),
grid AS (
  SELECT since, hour, CAST(hour AS DATE) AS day, hour >= today AS coming, CASE WHEN hour < today THEN today - 7 ELSE today END AS week
  FROM (SELECT *, unnest(generate_series(today - INTERVAL 7 DAY, today + INTERVAL 167 HOUR, INTERVAL 1 HOUR)) AS hour
        FROM span WHERE since IS NOT NULL)),
counted AS (
  SELECT g.hour, any_value(coming) AS coming, any_value((g.day - since) // 7) AS weeks, any_value(week - since) AS days,
         count(*) FILTER (date_trunc('hour', datetime) = g.hour) AS hits,
         count(*) FILTER (s.day < week) AS in_all,
         count(*) FILTER (s.day < week AND hour(datetime) = hour(g.hour)) AS in_hour,
         count(*) FILTER (s.day < week AND dayofweek(s.day) = dayofweek(g.day)) AS in_weekday
  FROM grid g, seen s GROUP BY g.hour)
SELECT hour, CASE WHEN NOT coming THEN hits END AS hits,
       coalesce(CASE WHEN weeks > 0 THEN in_weekday / weeks WHEN days > 0 THEN in_all / days END * in_hour / nullif(in_all, 0), 0) AS forecast
FROM counted"""
