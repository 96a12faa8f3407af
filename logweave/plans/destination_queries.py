"""Queries that name and clean destinations: IP cache, lookup, suffix rules, noise.

Each function takes a Spark session and the folder of stored tables and
returns a DataFrame; the ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.net import is_ipv4
from logweave.functions.orgs import clean_org_name as clean_org_expr
from logweave.operators import clean, enrich, parse
from logweave.operators.domains import registrable_domain as registrable_of
from logweave.operators.lookup import lookup_side
from logweave.plans import sql_chain as S
from logweave.plans.run import LogRun, named_columns
from logweave.sources import ip_cache, rule_files, workspace
from logweave.sources.tables import read_table


def classify_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct destination with ``is_ip``: is it an IPv4 literal?"""
    return enrich.classify_ip(LogRun(spark, folder).raw_hits)


CLASSIFY_IP_SQL = S.with_chain(f"SELECT domain, {S.is_ip('domain')} AS is_ip FROM (SELECT DISTINCT domain FROM hits)")


def destination_ips(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct IPv4 destinations of the hits."""
    return enrich.destination_ips(LogRun(spark, folder).raw_hits)


DESTINATION_IPS_SQL = S.with_chain(f"SELECT DISTINCT domain AS ip FROM hits WHERE {S.is_ip('domain')}")


def uncached_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Destination IPs that the stored cache does not name."""
    return LogRun(spark, folder).uncached


_REFRESH_CHAIN = S.LINES + "," + S.CACHE + "," + S.REFRESH

UNCACHED_IPS_SQL = S.with_chain("SELECT ip FROM uncached", _REFRESH_CHAIN)


def enrichment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: ``new_ips``, the number of destination IPs awaiting a lookup."""
    return LogRun(spark, folder).uncached.agg(F.count(F.lit(1)).alias("new_ips"))


ENRICHMENT_SUMMARY_SQL = S.with_chain("SELECT count(*) AS new_ips FROM uncached", _REFRESH_CHAIN)


def clean_org_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each lookup answer reduced to an organization name (its AS number dropped)."""
    return read_table(spark, folder, "ip_lookup").select("ip", clean_org_expr("raw_org").alias("org"))


CLEAN_ORG_NAME_SQL = S.with_chain("SELECT ip, org FROM cleaned_orgs", _REFRESH_CHAIN)


def resolve_orgs(spark: SparkSession, folder: str) -> DataFrame:
    """Organizations of uncached destination IPs; failed lookups are left out."""
    run = LogRun(spark, folder)
    return enrich.resolve_orgs(run.uncached, run.inputs.lookup)


RESOLVE_ORGS_SQL = S.with_chain("SELECT ip, org FROM resolved", _REFRESH_CHAIN)


def merge_ip_cache(spark: SparkSession, folder: str) -> DataFrame:
    """The stored cache plus the newly resolved IPs."""
    return LogRun(spark, folder).refreshed_cache


MERGE_IP_CACHE_SQL = S.with_chain("SELECT ip, org FROM refreshed", _REFRESH_CHAIN)


def refresh_ip_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the cache, store it as a new JSON snapshot and return the snapshot's rows."""
    run = LogRun(spark, folder)
    refreshed = workspace.materialize(run.refreshed_cache, "refreshed-cache")
    return ip_cache.read_written_cache(spark, ip_cache.write_ip_cache(refreshed, workspace.run_folder(spark, "ip-cache")))


REFRESH_IP_CACHE_SQL = MERGE_IP_CACHE_SQL


def read_ip_cache(spark: SparkSession, folder: str) -> DataFrame:
    """The stored cache document as ``(ip, org)`` rows."""
    return ip_cache.cache_from_documents(read_table(spark, folder, "ip_cache_doc"))


READ_IP_CACHE_SQL = S.with_chain("SELECT ip, org FROM cache", S.STORED_CACHE)


def write_ip_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored cache to a new JSON document and read it back."""
    cache = read_ip_cache(spark, folder)
    return ip_cache.read_written_cache(spark, ip_cache.write_ip_cache(cache, workspace.run_folder(spark, "ip-cache")))


WRITE_IP_CACHE_SQL = READ_IP_CACHE_SQL


def name_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Hits with ``clear_names``: the cached organization, else the destination."""
    return named_columns(LogRun(spark, folder).named)


NAME_DESTINATIONS_SQL = S.with_chain(f"SELECT {S.HIT_COLS}, clear_names FROM named")


def suffix_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Public suffix rules of the ICANN section with their three flags."""
    return rule_files.suffix_rules(read_table(spark, folder, "suffix_lines"), mixed=False)


SUFFIX_RULES_SQL = S.with_chain("SELECT suffix, is_rule, is_wildcard, is_exception FROM rules", S.RULES)


def registrable_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct destination with its registrable domain, or NULL."""
    run = LogRun(spark, folder)
    return registrable_of(run.raw_hits, run.rules, "domain")


REGISTRABLE_DOMAIN_SQL = S.with_chain(
    "SELECT domain, registrable FROM dom_reg",
    S.LINES + "," + S.RULES + "," + S.registrable_of("hits", "domain", "dom_reg"))


def flag_noise(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct destination with ``is_noise``: does it contain a noise word?"""
    return clean.flag_noise(LogRun(spark, folder).raw_hits)


FLAG_NOISE_SQL = S.with_chain(f"SELECT domain, {S.is_noisy('domain')} AS is_noise FROM (SELECT DISTINCT domain FROM hits)")


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Named hits with ordinary hosts reduced to their registrable domain."""
    return named_columns(LogRun(spark, folder).normalized)


NORMALIZE_NAMES_SQL = S.with_chain(f"SELECT {S.HIT_COLS}, clear_names FROM normalized")


def drop_keyword_noise(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized hits without those whose name contains a noise word."""
    return named_columns(LogRun(spark, folder).after_keywords)


DROP_KEYWORD_NOISE_SQL = S.with_chain(f"SELECT {S.HIT_COLS}, clear_names FROM kw_clean")


def drop_blocklisted(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword-cleaned hits without those whose name is in the blocklist."""
    return named_columns(LogRun(spark, folder).after_blocklist)


DROP_BLOCKLISTED_SQL = S.with_chain(f"SELECT {S.HIT_COLS}, clear_names FROM bl_clean")


def cleaning_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: hits left after keyword cleaning and their distinct names (NULL counts once)."""
    return LogRun(spark, folder).after_keywords.agg(
        F.count(F.lit(1)).alias("rows"),
        # countDistinct skips NULL; add one when a NULL name is present.
        (F.countDistinct("clear_names")
         + F.coalesce(F.max(F.col("clear_names").isNull().cast("long")), F.lit(0))).alias("names"),
    )


CLEANING_SUMMARY_SQL = S.with_chain(
    "SELECT count(*) AS rows, count(DISTINCT clear_names) "
    "+ CASE WHEN count(*) FILTER (WHERE clear_names IS NULL) > 0 THEN 1 ELSE 0 END AS names FROM kw_clean")


def read_blocklist(spark: SparkSession, folder: str) -> DataFrame:
    """The blocklist file as a set of exact names."""
    return rule_files.read_blocklist(read_table(spark, folder, "noise_lines"))


READ_BLOCKLIST_SQL = S.with_chain("SELECT name FROM blocklist", S.BLOCKLIST)


def blocklist_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and users that each blocklist entry removes, 0 for entries that match nothing."""
    run = LogRun(spark, folder)
    names = run.inputs.blocklist
    side = lookup_side(names.select(F.col("name").alias("_b")))
    matched = run.after_keywords.join(side, F.col("clear_names") == F.col("_b"), "inner")
    counts = matched.groupBy(F.col("_b").alias("name")).agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("email").alias("users"))
    return names.join(counts, "name", "left").select(
        "name", F.coalesce("hits", F.lit(0)).alias("hits"), F.coalesce("users", F.lit(0)).alias("users"))


BLOCKLIST_USAGE_SQL = S.with_chain("""
SELECT b.name, count(k.line_id) AS hits, count(DISTINCT k.email) AS users
FROM blocklist b LEFT JOIN kw_clean k ON k.clear_names = b.name GROUP BY b.name""")


def noise_share_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: hits removed as keyword noise or by the blocklist, unnamed and kept."""
    run = LogRun(spark, folder)
    side = lookup_side(run.inputs.blocklist.select(F.col("name").alias("_b"), F.lit(True).alias("_listed")))
    marked = run.normalized.join(side, F.col("clear_names") == F.col("_b"), "left")
    noisy = run.noisy("clear_names")
    listed = ~noisy & F.coalesce(F.col("_listed"), F.lit(False))
    unnamed = F.col("clear_names").isNull()
    out = marked.groupBy("email").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(noisy, 1)).alias("keyword_noise"),
        F.count(F.when(listed, 1)).alias("blocklisted"),
        F.count(F.when(unnamed, 1)).alias("unnamed"),
        F.count(F.when(~noisy & ~listed & ~unnamed, 1)).alias("kept"),
    )
    return out.withColumn("noise_share", (F.col("keyword_noise") + F.col("blocklisted")) / F.col("hits"))


NOISE_SHARE_BY_USER_SQL = S.with_chain(f"""
SELECT email, count(*) AS hits, count(*) FILTER (WHERE kw) AS keyword_noise,
       count(*) FILTER (WHERE NOT kw AND bl) AS blocklisted,
       count(*) FILTER (WHERE clear_names IS NULL) AS unnamed,
       count(*) FILTER (WHERE NOT kw AND NOT bl AND clear_names IS NOT NULL) AS kept,
       (count(*) FILTER (WHERE kw) + count(*) FILTER (WHERE NOT kw AND bl)) / count(*) AS noise_share
FROM (SELECT email, clear_names, {S.is_noisy('clear_names')} AS kw,
             EXISTS (SELECT 1 FROM blocklist b WHERE b.name = n.clear_names) AS bl FROM normalized n)
GROUP BY email""")


def destination_dispositions(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct destination with its final name and what the cleaning does with it.

    Hits are counted per destination first, so naming, the suffix joins and
    the blocklist probe run once per distinct destination.
    """
    run = LogRun(spark, folder)
    per_domain = run.hits.groupBy("domain").agg(F.count(F.lit(1)).alias("hits"))
    named = enrich.name_destinations(per_domain, run.cache)
    normalized = clean.normalize_names(named, run.rules, run.keywords, run.depth)
    side = lookup_side(run.inputs.blocklist.select(F.col("name").alias("_b"), F.lit(True).alias("_listed")))
    marked = normalized.join(side, F.col("clear_names") == F.col("_b"), "left")
    disposition = (
        F.when(run.noisy("clear_names"), "keyword")
        .when(F.coalesce(F.col("_listed"), F.lit(False)), "blocklist")
        .when(F.col("clear_names").isNull(), "no_name")
        .otherwise("kept")
    )
    return marked.select("domain", "clear_names", disposition.alias("disposition"), "hits")


DESTINATION_DISPOSITIONS_SQL = S.with_chain(f"""
SELECT domain, clear_names,
       CASE WHEN {S.is_noisy('clear_names')} THEN 'keyword'
            WHEN EXISTS (SELECT 1 FROM blocklist b WHERE b.name = d.clear_names) THEN 'blocklist'
            WHEN clear_names IS NULL THEN 'no_name' ELSE 'kept' END AS disposition,
       hits
FROM (SELECT domain, any_value(clear_names) AS clear_names, count(*) AS hits FROM normalized GROUP BY domain) d""")


def _ip_hits(run: LogRun) -> DataFrame:
    """Hits on IP destinations, written once so that the cache refresh and the report share one scan of the log."""
    found = run.raw_hits.where(is_ipv4("domain")).select("line_id", "domain", "email", "datetime")
    return workspace.materialize(parse.dedupe_replayed_lines(found), "ip-hits")


def organization_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Per organization of IP destinations (refreshed cache): IPs, hits and users."""
    run = LogRun(spark, folder)
    ip_hits = _ip_hits(run)
    refreshed, _ = enrich.refresh_cache(ip_hits, run.inputs.cache, run.inputs.lookup)
    side = lookup_side(refreshed.select(F.col("ip").alias("domain"), "org"))
    return ip_hits.join(side, "domain", "inner").groupBy("org").agg(
        F.countDistinct("domain").alias("ips"),
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct("email").alias("users"),
    )


ORGANIZATION_TRAFFIC_SQL = S.with_chain(f"""
SELECT c.org, count(DISTINCT h.domain) AS ips, count(*) AS hits, count(DISTINCT h.email) AS users
FROM hits h JOIN refreshed c ON h.domain = c.ip WHERE {S.is_ip('h.domain')} GROUP BY c.org""", _REFRESH_CHAIN)


def unresolved_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Destination IPs the refreshed cache still does not name, with their traffic."""
    run = LogRun(spark, folder)
    ip_hits = _ip_hits(run)
    refreshed, _ = enrich.refresh_cache(ip_hits, run.inputs.cache, run.inputs.lookup)
    keys = lookup_side(refreshed.select("ip"))
    return ip_hits.withColumnRenamed("domain", "ip").join(keys, "ip", "left_anti").groupBy("ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct("email").alias("users"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
    )


UNRESOLVED_DESTINATIONS_SQL = S.with_chain(f"""
SELECT domain AS ip, count(*) AS hits, count(DISTINCT email) AS users, min(datetime) AS first_seen,
       max(datetime) AS last_seen
FROM hits WHERE {S.is_ip('domain')} AND domain NOT IN (SELECT ip FROM refreshed) GROUP BY domain""", _REFRESH_CHAIN)


def lookup_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Cached IPs whose current lookup answer names another organization, with this log's traffic."""
    run = LogRun(spark, folder)
    hits = parse.good_hits(parse.parse_log(run.inputs.log))
    return enrich.lookup_drift(run.inputs.cache, run.inputs.lookup, hits)


LOOKUP_DRIFT_SQL = S.with_chain("""
SELECT d.ip, d.cached_org, d.lookup_org, count(h.domain) AS hits, count(DISTINCT h.email) AS users
FROM (SELECT c.ip, c.org AS cached_org, a.lookup_org
      FROM cache c JOIN (SELECT DISTINCT ip, org AS lookup_org FROM cleaned_orgs WHERE org IS NOT NULL) a
        ON c.ip = a.ip
      WHERE c.org IS DISTINCT FROM a.lookup_org) d
LEFT JOIN hits h ON h.domain = d.ip
GROUP BY d.ip, d.cached_org, d.lookup_org""", _REFRESH_CHAIN)
