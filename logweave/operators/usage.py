"""Reports on who uses the proxy and how: shared accounts, time online, automated traffic, embedded trackers, rejected clients, routes, sudden use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.net import is_ipv4
from logweave.functions.times import event_time, from_micros, ntz_micros
from logweave.operators import parse, sessions
from logweave.operators.intervals import US, join_stretches, peak_open
from logweave.sources.workspace import materialize


def shared_accounts(hits: DataFrame, window_seconds: int = 60, tasks: int | None = None) -> DataFrame:
    """Users seen from several IPv4 addresses within ``window_seconds``, with the most at one time.

    An address counts from each of its hits until the window after it ends, so
    its hits are first reduced to stretches without a longer pause; the peak
    is where most of a user's stretches are open. Replayed copies of a line
    are removed in the shuffle that makes the stretches.
    """
    keys = ("email", "src_ip")
    seen = sessions.aggregate_sessions(hits.where(is_ipv4("src_ip")).withColumn("clear_names", F.lit("")), window_seconds,
                                       dedupe_key="line_id", keys=keys, tasks=tasks)
    stretches = materialize(seen.select(*keys, "requests", ntz_micros("session_start").alias("first_us"),
                                        (ntz_micros("session_end") + window_seconds * US).alias("last_us")), "address-stretches")
    peaks = peak_open(stretches, ["email"]).where("peak >= 2")
    totals = (stretches.groupBy(*keys).agg(F.sum("requests").alias("hits"))
              .groupBy("email").agg(F.count("*").alias("addresses"), F.sum("hits").alias("hits")))
    return peaks.join(totals, "email").select(
        "email", F.col("peak").alias("peak_addresses"), from_micros("peak_us").alias("peak_at"), "addresses", "hits")


def user_online_time(kept: DataFrame) -> DataFrame:
    """Per user and day: seconds online, the same with simultaneous sessions each counted, and unbroken periods.

    Sessions that cross midnight are cut there.
    """
    day_us = 86_400 * US
    first, last = ntz_micros("session_start"), ntz_micros("session_end")
    days = F.explode(F.sequence(F.floor(first / day_us), F.floor(last / day_us)))
    parts = (kept.select("email", first.alias("_first"), last.alias("_last"), days.alias("day"))
             .select("email", "day", F.greatest("_first", F.col("day") * day_us).alias("first_us"),
                     F.least("_last", (F.col("day") + 1) * day_us).alias("last_us"))
             .where("last_us > first_us").withColumn("busy", F.col("last_us") - F.col("first_us")))
    periods = join_stretches(parts, ["email", "day"], totals=["busy"])
    return periods.groupBy("email", "day").agg(
        (F.sum(F.col("last_us") - F.col("first_us")) / F.lit(float(US))).alias("online_seconds"),
        (F.sum("busy") / F.lit(float(US))).alias("session_seconds"), F.count("*").alias("periods"),
    ).withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))


def background_candidates(all_sessions: DataFrame, min_pauses: int = 5, deviation_percent: int = 10) -> DataFrame:
    """Destinations that users contact at regular intervals, with the share of regular pauses between sessions.

    A pair's usual pause is the lower median of its pauses. It is the row in
    the middle of the pair's pauses in order of length, so they are sorted,
    with spill, but never gathered into one value. All windows share the
    pair's one shuffle.
    """
    pair = Window.partitionBy(*sessions.KEYS)
    start = ntz_micros("session_start")
    pauses = all_sessions.select(*sessions.KEYS, (start - F.lag(start).over(pair.orderBy(start))).alias("pause")).where("pause is not null")
    placed = pauses.select("*", F.count("*").over(pair).alias("n"), F.row_number().over(pair.orderBy("pause")).alias("place"))
    usual = F.max(F.when(F.col("place") == F.expr("(n + 1) div 2"), F.col("pause"))).over(pair)
    regular = F.abs(F.col("pause") - F.col("usual")) * 100 <= F.col("usual") * deviation_percent
    pairs = (placed.where(F.col("n") >= min_pauses).withColumn("usual", usual).groupBy(*sessions.KEYS)
             .agg(F.count("*").alias("pauses"), F.count_if(regular).alias("regular")))
    return pairs.groupBy("clear_names").agg(
        F.count("*").alias("users"), F.sum("pauses").alias("pauses"), F.sum("regular").alias("regular"),
    ).withColumn("regular_share", F.col("regular") / F.col("pauses"))


def embedded_destinations(all_sessions: DataFrame, lead_seconds: int = 5) -> DataFrame:
    """Destinations with the share of their sessions that another one leads, as pages lead the trackers they embed.

    A session is led by every other destination with a session of the same
    user that starts before it by at most ``lead_seconds``, which must not
    exceed the gap between sessions: then a destination leads a session once
    at most. Each session is dealt to its user's time bucket and, as a leader
    only, to the next one, so one shuffle brings leaders and led together and
    a busy user is spread over many buckets.
    """
    lead_us = lead_seconds * US
    start = ntz_micros("session_start")
    own = F.floor(start / F.lit(lead_us))
    dealt = all_sessions.select(*sessions.KEYS, start.alias("us"), F.explode(F.array(F.struct(own.alias("bucket"), F.lit(True).alias("own")),
                                                                                   F.struct((own + 1).alias("bucket"), F.lit(False).alias("own")))).alias("at"))
    before = Window.partitionBy("email", "at.bucket").orderBy("us").rangeBetween(-lead_us, -1)
    led = dealt.select(*sessions.KEYS, "at.own", F.collect_list("clear_names").over(before).alias("leaders")).where("own")
    # One row for the session itself, without a leader, and one for each leader.
    parts = led.select("clear_names", "email", (F.size("leaders") > 0).cast("long").alias("led"),
                       F.explode(F.concat(F.array(F.lit(None).cast("string")), F.col("leaders"))).alias("leader"))
    itself = F.col("leader").isNull()
    counted = parts.groupBy("clear_names", "leader", F.when(itself, F.col("email")).alias("user")).agg(
        F.count("*").alias("n"), F.sum("led").alias("led"))
    most = F.min(F.when(~itself, F.struct((-F.col("n")).alias("less"), F.col("leader").alias("name"))))
    return counted.groupBy("clear_names").agg(
        F.sum(F.when(itself, F.col("n"))).alias("sessions"), F.count_if(itself).alias("users"),
        F.sum(F.when(itself, F.col("led"))).alias("led"), most.alias("most"),
    ).select("clear_names", "sessions", "users", "led", (F.col("led") / F.col("sessions")).alias("led_share"),
             F.col("most.name").alias("leader"), F.coalesce(-F.col("most.less"), F.lit(0)).cast("long").alias("leader_sessions"))


def rejected_sources(log: DataFrame) -> DataFrame:
    """Addresses with rejected connections: how many, on how many nodes and when, and their accepted traffic.

    Rejected and accepted lines come from one scan. Each is reduced to its
    address, its time and who it counts for, a node or a user, before copies
    of a line are removed.
    """
    tokens = F.col("tokens")
    accepted = parse.accepted()
    address = F.get(F.filter(F.split(F.get(tokens, 3), ":", -1), is_ipv4), 0)
    lines = (parse.tokenize_lines(log.select("line_id", "node", "value")).where(accepted | F.array_contains(tokens, "rejected"))
             .select("line_id", address.alias("src_ip"), accepted.alias("accepted"),
                     F.when(accepted, F.try_element_at(tokens, F.lit(-1))).otherwise(F.col("node")).alias("who"),
                     F.when(~accepted, event_time(F.get(tokens, 0), F.get(tokens, 1))).alias("time"))
             .where("src_ip is not null"))
    parts = (parse.dedupe_replayed_lines(lines).groupBy("src_ip", "accepted", "who")
             .agg(F.count("*").alias("n"), F.min("time").alias("first"), F.max("time").alias("last")))
    rejected = ~F.col("accepted")

    def total(of):
        return F.coalesce(F.sum(F.when(of, F.col("n"))), F.lit(0)).cast("long")

    return parts.groupBy("src_ip").agg(
        total(rejected).alias("rejected"), F.count_if(rejected).alias("nodes"), F.min("first").alias("first_rejected"),
        F.max("last").alias("last_rejected"), total(F.col("accepted")).alias("accepted"), F.count_if("accepted").alias("users"),
    ).where("rejected > 0")


def route_traffic(log: DataFrame) -> DataFrame:
    """Hits, users and destinations per route of the proxy, ``inbound`` and ``outbound`` as its route tags name them.

    The tag is the bracketed part after a line's destination; without a whole
    one both names are null. Each line is reduced to its route, user and
    destination before copies of it are removed, and these are counted before
    routes are, so a route that carries nearly all lines is no task of its own.
    """
    tokens = F.col("tokens")
    rest = F.slice(tokens, F.lit(7), F.size(tokens))
    opened = F.array_position(F.transform(rest, lambda t: t.startswith("[")), True)
    tagged = F.when(opened > 0, F.slice(rest, opened.cast("int"), F.size(rest)))
    closed = F.array_position(F.transform(tagged, lambda t: t.endswith("]")), True)
    tag = F.when(closed > 0, F.array_join(F.slice(tagged, F.lit(1), closed.cast("int")), " "))
    names = F.split(F.substring(tag, F.lit(2), F.length(tag) - 2), " >> ", 2)
    hits = parse.parse_fields(parse.accepted_lines(parse.tokenize_lines(log.select("line_id", "value")))).where("reason is null")
    lines = hits.select("line_id", names.alias("names"), "email", "domain")
    parts = (parse.dedupe_replayed_lines(lines)
             .groupBy(F.get("names", F.lit(0)).alias("inbound"), F.get("names", F.lit(1)).alias("outbound"), "email", "domain")
             .agg(F.count("*").alias("n")))
    return parts.groupBy("inbound", "outbound").agg(
        F.sum("n").alias("hits"), F.count_distinct("email").alias("users"), F.count_distinct("domain").alias("destinations"))


def usage_jumps(hits: DataFrame, days_before: int = 28, min_days: int = 5, factor: int = 3) -> DataFrame:
    """Days on which a user has at least ``factor`` times the usual number of hits, which points to a leaked account or malware.

    ``usual`` is the lower median over the user's active days among the
    ``days_before`` dates before, of which there must be ``min_days``.
    ``new_addresses`` are the day's IPv4 addresses that no earlier date of the
    user has. Hits are counted per user, date and address at first, so all
    later steps see one small row for each, and the windows one for each day.
    """
    lines = parse.dedupe_replayed_lines(hits.select("line_id", "email", F.to_date("datetime").alias("day"), "src_ip"))
    counted = materialize(lines.groupBy("email", "day", "src_ip").agg(F.count("*").alias("hits")), "daily-addresses")
    seen = is_ipv4("src_ip")
    days = counted.groupBy("email", "day").agg(F.sum("hits").alias("hits"), F.count_if(seen).alias("addresses"))
    first = counted.where(seen).groupBy("email", "src_ip").agg(F.min("day").alias("day")).groupBy("email", "day").agg(
        F.count("*").alias("new_addresses"))
    before = Window.partitionBy("email").orderBy(F.unix_date("day")).rangeBetween(-days_before, -1)
    usual = F.when(F.size("before") >= min_days, F.get(F.sort_array("before"), F.expr("(size(before) + 1) div 2 - 1").cast("int")))
    jumps = days.withColumn("before", F.collect_list("hits").over(before)).withColumn("usual", usual).where(F.col("hits") >= F.col("usual") * factor)
    return jumps.join(first, ["email", "day"], "left").select(
        "email", "day", "hits", "usual", "addresses", F.coalesce("new_addresses", F.lit(0)).cast("long").alias("new_addresses"))
