"""The log-to-sessions job, composed from the operators as one lazy plan.

    log lines -> accepted lines -> hits (+ quarantine) -> named hits
      -> normalized names -> no keyword noise -> no blocklisted names
      -> sessions split at gaps over 15 s -> sessions of 1 s or more

Inputs are DataFrames, so each step can be tested and reused on its own:

* ``log``: ``line_id, value`` (+ optional ``node, received_at``); rows with one
  ``line_id`` are replayed copies and count once;
* ``cache``: ``ip, org``; ``lookup``: ``ip, raw_org``;
* ``blocklist``: ``name``; ``rules``: ``suffix, is_rule, is_wildcard, is_exception``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from logweave.functions.noise import NOISE_WORDS
from logweave.operators import clean, enrich, parse, sessions
from logweave.operators.domains import rule_depth
from logweave.sources import ip_cache, log_files, rule_files, tables, workspace


class JobInputs:
    """The tables one run reads.

    Built from DataFrames, or lazily from a folder of stored tables with
    :meth:`from_folder`. The small dimensions (cache, blocklist, suffix
    rules) are checkpointed when first used, so every join that probes them
    reads a materialized table instead of recomputing it. Each run has its
    own inputs and so sees the files as they are when it starts.
    """

    def __init__(self, log: DataFrame, cache: DataFrame, lookup: DataFrame, blocklist: DataFrame,
                 rules: DataFrame, store: DataFrame):
        self._tables = dict(log=log, cache=cache, lookup=lookup, blocklist=blocklist, rules=rules, store=store)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "JobInputs":
        """Read a folder of stored tables (see :mod:`logweave.sources.tables`)."""
        inputs = cls.__new__(cls)
        inputs._tables = {}
        inputs._spark = spark
        inputs._folder = folder
        return inputs

    def _get(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._load(name)
        return self._tables[name]

    def _load(self, name: str) -> DataFrame:
        spark, folder = self._spark, self._folder

        def read(table: str) -> DataFrame:
            return tables.read_table(spark, folder, table)

        if name == "log":
            return tables.proxy_log(spark, folder)
        if name == "lookup":
            return read("ip_lookup")
        if name == "store":
            return read("session_store")
        workspace.checkpoint_root(spark)
        if name == "cache":
            return ip_cache.cache_from_documents(read("ip_cache_doc")).checkpoint()
        if name == "blocklist":
            return rule_files.read_blocklist(read("noise_lines")).checkpoint()
        if name == "rules":
            return rule_files.suffix_rules(read("suffix_lines")).checkpoint()
        raise KeyError(name)

    log = property(lambda self: self._get("log"))
    cache = property(lambda self: self._get("cache"))
    lookup = property(lambda self: self._get("lookup"))
    blocklist = property(lambda self: self._get("blocklist"))
    rules = property(lambda self: self._get("rules"))
    store = property(lambda self: self._get("store"))


def parsed_lines(log: DataFrame, keep: tuple[str, ...] = (), dedupe: bool = True) -> DataFrame:
    """Accepted lines with hit fields and ``reason``; one row per line id when ``dedupe``."""
    parsed = parse.parse_log(log, keep)
    return parse.dedupe_replayed_lines(parsed) if dedupe else parsed


def hits(log: DataFrame, keep: tuple[str, ...] = (), dedupe: bool = True) -> DataFrame:
    """Parsed hits of accepted, well-formed lines."""
    return parse.good_hits(parsed_lines(log, keep, dedupe), keep)


def quarantine(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted lines that cannot be parsed, with ``reason``; one row per line id."""
    return parse.quarantined(parsed_lines(log, keep, True), keep)


def cleaned(named: DataFrame, rules: DataFrame, keywords: Iterable[str] = NOISE_WORDS,
            depth: int | None = None) -> DataFrame:
    """Normalize names and drop keyword noise."""
    keywords = tuple(keywords)
    return clean.drop_keyword_noise(clean.normalize_names(named, rules, keywords, depth), keywords)


def session_hits(named: DataFrame, rules: DataFrame, blocklist: DataFrame,
                 keywords: Iterable[str] = NOISE_WORDS, depth: int | None = None) -> DataFrame:
    """Named hits after normalization, keyword cleaning and the blocklist."""
    return clean.drop_blocklisted(cleaned(named, rules, keywords, depth), blocklist)


def build_sessions(log: DataFrame, cache: DataFrame, rules: DataFrame, blocklist: DataFrame,
                   keywords: Iterable[str] = NOISE_WORDS, gap_seconds: float = sessions.DEFAULT_GAP_SECONDS,
                   min_seconds: float = 1.0, min_requests: int = 1,
                   bucket_seconds: int = sessions.DEFAULT_BUCKET_SECONDS, replays: bool = True) -> DataFrame:
    """Kept sessions of a raw log, naming destinations with ``cache`` as given.

    Replayed copies of a line are removed inside the session shuffle, so the
    log is shuffled once. Without ``replays`` every line counts.
    """
    raw_hits = hits(log, dedupe=False)
    named = enrich.name_destinations(raw_hits, cache)
    keep = session_hits(named, rules, blocklist, keywords, rule_depth(rules))
    return sessions.sessionize(keep, gap_seconds, min_seconds, min_requests, bucket_seconds,
                               dedupe_key="line_id" if replays else None, tasks=sessions.tasks_for(log))


def build_sessions_from_files(spark: SparkSession, log: str | list[str], cache: str, blocklist: str, suffixes: str,
                              **settings) -> DataFrame:
    """Kept sessions of plain text files: logs, the cache's JSON document, the blocklist and the public suffix list.

    Lines may end at LF, CR or CR LF, and each one counts. A missing cache
    file is an empty cache. ``settings`` are those of :func:`build_sessions`.
    """
    workspace.checkpoint_root(spark)
    lines = log_files.numbered(log_files.read_log(spark, log, any_line_end=True))
    rules = rule_files.suffix_rules(rule_files.read_lines(spark, suffixes)).checkpoint()
    names = rule_files.read_blocklist(rule_files.read_lines(spark, blocklist)).checkpoint()
    return build_sessions(lines, ip_cache.read_ip_cache(spark, cache).checkpoint(), rules, names, replays=False, **settings)
