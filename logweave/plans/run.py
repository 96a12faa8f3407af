"""One run's derived tables, built lazily from a folder of stored tables.

:class:`LogRun` names every intermediate result of the log-to-sessions job
(parsed lines, hits, named, normalized and cleaned hits, sessions), so each
report can start from the stage it needs. Nothing is computed until a
DataFrame is used, except the row counts that decide whether a dimension is
small enough to broadcast.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.noise import NOISE_WORDS, is_noisy
from logweave.operators import clean, enrich, parse, sessions
from logweave.operators.domains import rule_depth
from logweave.plans.job import JobInputs

NAMED_COLUMNS = parse.HIT_COLUMNS + ("clear_names",)


class LogRun:
    """The stages of one run over the tables of ``folder``.

    ``refresh=True`` names destinations with the cache refreshed from the
    lookup table; otherwise the stored cache is used as it is.
    """

    def __init__(self, spark: SparkSession, folder: str, refresh: bool = False,
                 keywords: tuple[str, ...] = NOISE_WORDS):
        self.spark = spark
        self.folder = folder
        self.refresh = refresh
        self.keywords = tuple(keywords)

    @cached_property
    def inputs(self) -> JobInputs:
        return JobInputs.from_folder(self.spark, self.folder)

    @cached_property
    def lines(self) -> DataFrame:
        """The stored log, one row per line id."""
        return parse.dedupe_replayed_lines(self.inputs.log)

    @cached_property
    def tokenized(self) -> DataFrame:
        return parse.tokenize_lines(self.lines.select("line_id", "node", "received_at", "value"))

    @cached_property
    def parsed(self) -> DataFrame:
        """Accepted lines, one per line id, with hit fields, ``reason``, node and arrival time.

        Replays are removed before tokenizing, on the line id alone, so the
        shuffle carries the raw rows once and no parsing is repeated.
        """
        return parse.parse_fields(parse.accepted_lines(self.tokenized)).drop("tokens")

    @cached_property
    def hits(self) -> DataFrame:
        """Hits of parsed lines with no quarantine reason, plus node and arrival time."""
        return parse.good_hits(self.parsed, ("node", "received_at"))

    @cached_property
    def raw_hits(self) -> DataFrame:
        """Hits of the stored log with replayed copies kept, for results that are distinct sets.

        Replays cannot change which destinations occur, so the distinct IPs
        and names taken from these hits need no shuffle of the whole log.
        """
        return parse.good_hits(parse.parse_log(self.inputs.log))

    @cached_property
    def quarantine(self) -> DataFrame:
        """Lines that failed, one per line id; only these few are shuffled to remove replays."""
        failed = parse.quarantined(parse.parse_log(self.inputs.log, ("node",)), ("node",))
        return parse.dedupe_replayed_lines(failed)

    @cached_property
    def rules(self) -> DataFrame:
        return self.inputs.rules

    @cached_property
    def depth(self) -> int:
        return rule_depth(self.rules)

    @cached_property
    def cache(self) -> DataFrame:
        """The cache used for naming: stored, or refreshed when ``refresh`` is set."""
        if not self.refresh:
            return self.inputs.cache
        return self.refreshed_cache

    @cached_property
    def uncached(self) -> DataFrame:
        return enrich.uncached_ips(enrich.destination_ips(self.raw_hits), self.inputs.cache)

    @cached_property
    def refreshed_cache(self) -> DataFrame:
        resolved = enrich.resolve_orgs(self.uncached, self.inputs.lookup)
        return enrich.merge_ip_cache(self.inputs.cache, resolved)

    @cached_property
    def named(self) -> DataFrame:
        """Hits with ``clear_names`` from the cache, plus node and arrival time."""
        return enrich.name_destinations(self.hits, self.cache)

    @cached_property
    def normalized(self) -> DataFrame:
        return clean.normalize_names(self.named, self.rules, self.keywords, self.depth)

    @cached_property
    def after_keywords(self) -> DataFrame:
        return clean.drop_keyword_noise(self.normalized, self.keywords)

    @cached_property
    def after_blocklist(self) -> DataFrame:
        return clean.drop_blocklisted(self.after_keywords, self.inputs.blocklist)

    @cached_property
    def keyed(self) -> DataFrame:
        return sessions.keyed_hits(self.after_blocklist)

    @cached_property
    def tasks(self) -> int:
        """Tasks that share the log's hits when they are sessionized."""
        return sessions.tasks_for(self.inputs.log)

    @cached_property
    def all_sessions(self) -> DataFrame:
        """Every session with its length, short ones included."""
        return sessions.session_duration(sessions.aggregate_sessions(
            self.replayed_hits, dedupe_key="line_id", tasks=self.tasks))

    @cached_property
    def replayed_hits(self) -> DataFrame:
        """Cleaned hits of the stored log with replayed copies kept, for steps that remove them in their own shuffle."""
        named = enrich.name_destinations(self.raw_hits, self.cache)
        cleaned = clean.drop_keyword_noise(
            clean.normalize_names(named, self.rules, self.keywords, self.depth), self.keywords)
        return clean.drop_blocklisted(cleaned, self.inputs.blocklist)

    @cached_property
    def kept(self) -> DataFrame:
        """Kept sessions, computed from the raw log with replays removed in the session shuffle."""
        return sessions.sessionize(self.replayed_hits, dedupe_key="line_id", tasks=self.tasks)

    def noisy(self, column: str):
        return is_noisy(column, self.keywords)


def named_columns(df: DataFrame) -> DataFrame:
    """The named-hit columns in their documented order."""
    return df.select(*NAMED_COLUMNS)


def hit_columns(df: DataFrame) -> DataFrame:
    return df.select(*parse.HIT_COLUMNS)


def count_of(df: DataFrame, name: str):
    return F.count(F.lit(1)).alias(name)
