"""The log-to-sessions chain stated as plain SQL, for checking the DataFrame plans.

Each query module states its result as one SQL statement over the stored
tables, registered as views under their names (``proxy_log``,
``ip_cache_doc``, ``ip_lookup``, ``noise_lines``, ``suffix_lines``,
``session_store``). The statements are written in the DuckDB dialect and
share the common table expressions below, so a test can run them in an
embedded DuckDB and compare the rows with the Spark result.

The chain is written independently of the DataFrame code: tokens come from
a regex over the line, the registrable domain from a join of every label
suffix against the rule table, and sessions from ``lag`` and a running
``sum`` over one window per key.
"""

from __future__ import annotations

# Characters that separate words: tab, LF, VT, FF, CR, U+001C-U+001F, space,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and
# U+3000 (RE2 class syntax).
WS = r"\t\n\x0B\x0C\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
WORD = "[^" + WS + "]+"
EDGES = "^[" + WS + "]+|[" + WS + "]+$"

# The default noise words, as one case-insensitive alternation.
NOISE = ("(?i)(adserver|adservice|adsystem|adtech|bid|click|cpm|criteo|dsp|impression|openx|pixel"
         "|rtb|rubicon|ssp|sync|track)")

OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4 = OCTET + r"(\." + OCTET + "){3}"

DATE = "[0-9]{4}/[0-9]{2}/[0-9]{2}"
TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def is_ip(col: str) -> str:
    return f"coalesce(regexp_full_match({col}, '{IPV4}'), false)"


def is_noisy(col: str) -> str:
    return f"coalesce(regexp_matches({col}, '{NOISE}'), false)"


# Lines, tokens, accepted lines and their fields.
LINES = f"""
lines AS (SELECT DISTINCT line_id, node, received_at, value FROM proxy_log),
tok AS (SELECT *, regexp_extract_all(value, '{WORD}') AS t FROM lines),
acc AS (SELECT * FROM tok WHERE len(t) >= 9 AND list_contains(t, 'accepted')),
fields AS (
  SELECT line_id, node, received_at, value, t[1] AS date, t[2] AS time,
         string_split(t[4], ':') AS s, string_split(t[6], ':') AS d, t[len(t)] AS email
  FROM acc),
parsed AS (
  SELECT line_id, node, received_at, value, date, time, s[1] AS src_ip, s[2] AS src_port,
         d[1] AS protocol, d[2] AS domain, d[3] AS port, email,
         CASE WHEN regexp_full_match(date, '{DATE}') AND regexp_full_match(time, '{TIME}')
              THEN try_cast(replace(date, '/', '-') || ' ' || time AS TIMESTAMP) END AS datetime,
         CASE WHEN len(s) < 2 OR len(d) < 3 THEN 'endpoint' END AS endpoint_fault
  FROM fields),
quarantine AS (
  SELECT line_id, node, value, coalesce(endpoint_fault, 'time') AS reason FROM parsed
  WHERE endpoint_fault IS NOT NULL OR datetime IS NULL),
hits AS (
  SELECT line_id, date, time, src_ip, src_port, protocol, domain, port, email, datetime FROM parsed
  WHERE endpoint_fault IS NULL AND datetime IS NOT NULL)"""

# The stored cache, and hits named with it.
STORED_CACHE = """
cache AS (
  SELECT unnest(map_keys(m)) AS ip, unnest(map_values(m)) AS org
  FROM (SELECT CAST(CAST(body AS JSON) AS MAP(VARCHAR, VARCHAR)) AS m FROM ip_cache_doc))"""
CACHE = STORED_CACHE + """,
named AS (
  SELECT h.*, coalesce(c.org, h.domain) AS clear_names FROM hits h LEFT JOIN cache c ON h.domain = c.ip)"""

# The cache refreshed from the lookup table.
REFRESH = f"""
dest_ips AS (SELECT DISTINCT domain AS ip FROM hits WHERE {is_ip('domain')}),
uncached AS (SELECT ip FROM dest_ips WHERE ip NOT IN (SELECT ip FROM cache)),
lookup_words AS (SELECT ip, regexp_extract_all(raw_org, '{WORD}') AS w FROM ip_lookup),
cleaned_orgs AS (SELECT ip, nullif(array_to_string(w[2:], ' '), '') AS org FROM lookup_words),
resolved AS (SELECT u.ip, o.org FROM uncached u JOIN cleaned_orgs o ON u.ip = o.ip WHERE o.org IS NOT NULL),
refreshed AS (SELECT ip, org FROM cache UNION ALL SELECT ip, org FROM resolved)"""


def _digit(d: str) -> str:
    return f"(CASE WHEN {d} < 26 THEN chr(CAST(97 + {d} AS INTEGER)) ELSE chr(CAST(22 + {d} AS INTEGER)) END)"


# RFC 3492 punycode as a state machine over one label per row: idx = 0 starts
# an outer round, 1..L scans code points, q holds a delta being written out,
# and idx > L ends a round.
_T = "(CASE WHEN k <= bias THEN 1 WHEN k >= bias + 26 THEN 26 ELSE k - bias END)"
_C = "cps[idx]"
_M = "list_min(list_filter(cps, lambda c: c >= n))"
_D0 = "(CASE WHEN h = b THEN delta // 700 ELSE delta // 2 END)"
_D1 = f"({_D0} + {_D0} // (h + 1))"
_J = (f"(CASE WHEN {_D1} <= 455 THEN 0 WHEN {_D1} // 35 <= 455 THEN 1 WHEN {_D1} // 1225 <= 455 THEN 2"
      f" WHEN {_D1} // 42875 <= 455 THEN 3 ELSE 4 END)")
_DF = f"({_D1} // CAST(pow(35, {_J}) AS BIGINT))"
_ADAPT = f"(36 * {_J} + (36 * {_DF}) // ({_DF} + 38))"
_SCAN = "(idx BETWEEN 1 AND len(cps) AND q IS NULL)"
_EMIT_LAST = f"(q IS NOT NULL AND q < {_T})"
_EMIT_MORE = f"(q IS NOT NULL AND q >= {_T})"

PUNYCODE = f"""
rule_labels AS (
  SELECT DISTINCT label FROM (SELECT unnest(string_split(suffix, '.')) AS label FROM flagged_rules)
  WHERE NOT regexp_full_match(label, '[\\x00-\\x7F]*')),
label_cps AS (
  SELECT label, list_transform(range(1, length(label) + 1), lambda i: unicode(substring(label, i, 1))) AS cps
  FROM rule_labels),
puny(label, cps, n, delta, bias, h, b, out, idx, q, k, done) AS (
  SELECT label, cps, CAST(128 AS BIGINT), CAST(0 AS BIGINT), CAST(72 AS BIGINT),
         CAST(len(list_filter(cps, lambda c: c < 128)) AS BIGINT),
         CAST(len(list_filter(cps, lambda c: c < 128)) AS BIGINT),
         array_to_string(list_transform(list_filter(cps, lambda c: c < 128), lambda c: chr(CAST(c AS INTEGER))), '')
           || CASE WHEN len(list_filter(cps, lambda c: c < 128)) > 0 THEN '-' ELSE '' END,
         CAST(0 AS BIGINT), CAST(NULL AS BIGINT), CAST(0 AS BIGINT), false
  FROM label_cps
  UNION ALL
  SELECT label, cps,
    CASE WHEN idx = 0 THEN {_M} WHEN idx > len(cps) THEN n + 1 ELSE n END,
    CASE WHEN idx = 0 THEN delta + ({_M} - n) * (h + 1)
         WHEN {_SCAN} AND {_C} < n THEN delta + 1
         WHEN {_EMIT_LAST} THEN 0
         WHEN idx > len(cps) THEN delta + 1
         ELSE delta END,
    CASE WHEN {_EMIT_LAST} THEN {_ADAPT} ELSE bias END,
    CASE WHEN {_EMIT_LAST} THEN h + 1 ELSE h END,
    b,
    CASE WHEN {_EMIT_LAST} THEN out || {_digit('q')}
         WHEN {_EMIT_MORE} THEN out || {_digit(f'({_T} + (q - {_T}) % (36 - {_T}))')}
         ELSE out END,
    CASE WHEN idx = 0 THEN 1
         WHEN {_SCAN} AND {_C} = n THEN idx
         WHEN {_SCAN} THEN idx + 1
         WHEN {_EMIT_LAST} THEN idx + 1
         WHEN idx > len(cps) THEN 0
         ELSE idx END,
    CASE WHEN {_SCAN} AND {_C} = n THEN delta
         WHEN {_EMIT_MORE} THEN (q - {_T}) // (36 - {_T})
         ELSE NULL END,
    CASE WHEN {_SCAN} AND {_C} = n THEN 36 WHEN {_EMIT_MORE} THEN k + 36 ELSE k END,
    idx > len(cps) AND h >= len(cps)
  FROM puny WHERE NOT done),
puny_labels AS (SELECT label, 'xn--' || out AS encoded FROM puny WHERE done)"""

# Suffix rules of the ICANN section, with punycode copies of Unicode rules.
RULES = f"""
rule_words AS (
  SELECT line_no, regexp_extract_all(text, '{WORD}')[1] AS w,
         regexp_replace(text, '{EDGES}', '', 'g') AS stripped
  FROM suffix_lines),
private_from AS (SELECT min(line_no) AS p FROM rule_words WHERE stripped = '// ===BEGIN PRIVATE DOMAINS==='),
icann_words AS (
  SELECT lower(w) AS w FROM rule_words, private_from
  WHERE (p IS NULL OR line_no < p) AND w IS NOT NULL AND NOT starts_with(w, '//')),
flagged_rules AS (
  SELECT CASE WHEN starts_with(w, '!') THEN substr(w, 2) WHEN starts_with(w, '*.') THEN substr(w, 3) ELSE w END
           AS suffix,
         NOT starts_with(w, '!') AND NOT starts_with(w, '*.') AS r,
         starts_with(w, '*.') AS wc, starts_with(w, '!') AS e
  FROM icann_words),{PUNYCODE},
encoded_rules AS (
  SELECT f.suffix, string_agg(coalesce(p.encoded, x.label), '.' ORDER BY x.pos) AS encoded
  FROM (SELECT DISTINCT suffix FROM flagged_rules WHERE NOT regexp_full_match(suffix, '[\\x00-\\x7F]*')) f,
       LATERAL (SELECT unnest(string_split(f.suffix, '.')) AS label,
                       generate_subscripts(string_split(f.suffix, '.'), 1) AS pos) x
       LEFT JOIN puny_labels p ON p.label = x.label
  GROUP BY f.suffix),
all_flags AS (
  SELECT suffix, r, wc, e FROM flagged_rules
  UNION ALL SELECT e2.encoded, f.r, f.wc, f.e FROM flagged_rules f JOIN encoded_rules e2 ON f.suffix = e2.suffix),
rules AS (
  SELECT suffix, bool_or(r) AS is_rule, bool_or(wc) AS is_wildcard, bool_or(e) AS is_exception
  FROM all_flags GROUP BY suffix)"""


def registrable_of(source: str, column: str, name: str) -> str:
    """CTEs ending in ``name``: distinct ``column`` of ``source`` with ``registrable``."""
    return f"""
{name}_hosts AS (
  SELECT DISTINCT {column} AS host, string_split(regexp_replace({column}, '\\.+$', ''), '.') AS l
  FROM {source} WHERE {column} IS NOT NULL),
{name}_cands AS (
  SELECT host, l, k, array_to_string(list_transform(l[len(l) - k + 1:], lambda x: lower(x)), '.') AS cand
  FROM (SELECT host, l, unnest(range(1, len(l) + 1)) AS k FROM {name}_hosts)),
{name}_lens AS (
  SELECT c.host, c.l,
         max(CASE WHEN r.is_exception THEN c.k - 1 END) AS exc_len,
         max(greatest(CASE WHEN r.is_rule THEN c.k END,
                      CASE WHEN r.is_wildcard AND len(c.l) > c.k THEN c.k + 1 END)) AS match_len
  FROM {name}_cands c LEFT JOIN rules r ON r.suffix = c.cand
  GROUP BY c.host, c.l),
{name} AS (
  SELECT host AS {column},
         CASE WHEN coalesce(exc_len, match_len, 0) > 0 AND len(l) >= coalesce(exc_len, match_len) + 1
              THEN array_to_string(l[len(l) - coalesce(exc_len, match_len):], '.') END AS registrable
  FROM {name}_lens)"""


HIT_COLS = "line_id, date, time, src_ip, src_port, protocol, domain, port, email, datetime"

# Blocklist names, normalized hits, and the two noise filters.
BLOCKLIST = f"""
blocklist AS (
  SELECT DISTINCT regexp_replace(text, '{EDGES}', '', 'g') AS name FROM noise_lines
  WHERE regexp_replace(text, '{EDGES}', '', 'g') <> '')"""
CLEAN = BLOCKLIST + f""",{registrable_of('named', 'clear_names', 'named_reg')},
normalized AS (
  SELECT {', '.join('n.' + c for c in HIT_COLS.split(', '))},
         CASE WHEN NOT {is_ip('n.domain')} AND NOT {is_noisy('n.domain')} THEN g.registrable
              ELSE n.clear_names END AS clear_names
  FROM named n LEFT JOIN named_reg g ON n.clear_names = g.clear_names),
kw_clean AS (SELECT * FROM normalized WHERE NOT {is_noisy('clear_names')}),
bl_clean AS (SELECT * FROM kw_clean k WHERE NOT EXISTS (SELECT 1 FROM blocklist b WHERE b.name = k.clear_names)),
keyed AS (SELECT * FROM bl_clean WHERE clear_names IS NOT NULL)"""


def sessions_of(source: str, gap: str, name: str) -> str:
    """CTEs ending in ``name``: all sessions of ``source`` hits at a gap of ``gap`` seconds."""
    return f"""
{name}_gaps AS (
  SELECT email, clear_names, datetime,
         date_diff('microsecond', lag(datetime) OVER (PARTITION BY email, clear_names ORDER BY datetime), datetime)
           / 1e6 AS time_diff
  FROM {source}),
{name}_breaks AS (SELECT *, coalesce(time_diff > {gap}, false) AS new_session FROM {name}_gaps),
{name}_ids AS (
  SELECT *, sum(CAST(new_session AS BIGINT)) OVER (PARTITION BY email, clear_names ORDER BY datetime)
           AS session_id
  FROM {name}_breaks),
{name} AS (
  SELECT email, clear_names, session_id, min(datetime) AS session_start, max(datetime) AS session_end,
         count(*) AS requests,
         date_diff('microsecond', min(datetime), max(datetime)) / 1e6 AS session_time
  FROM {name}_ids GROUP BY email, clear_names, session_id)"""


SESSIONS = sessions_of("keyed", "15", "all_sessions") + """,
kept AS (SELECT * FROM all_sessions WHERE session_time >= 1 AND requests >= 1)"""

# The whole chain with the stored cache, from lines to kept sessions.
CHAIN = LINES + "," + CACHE + "," + RULES + "," + CLEAN + "," + SESSIONS

# The same chain named with the refreshed cache.
REFRESHED_CHAIN = (LINES + "," + CACHE.replace("named AS", "stored_named AS") + "," + REFRESH + """,
named AS (
  SELECT h.*, coalesce(c.org, h.domain) AS clear_names FROM hits h LEFT JOIN refreshed c ON h.domain = c.ip)"""
                   + "," + RULES + "," + CLEAN + "," + SESSIONS)


def with_chain(select: str, chain: str = CHAIN) -> str:
    """One statement: the chain's CTEs followed by ``select``."""
    return "WITH RECURSIVE" + chain + "\n" + select
