"""Lasting pseudonyms for the users and client addresses of log lines.

A log with pseudonyms can be handed to analysts and still be cut into the same
sessions. Pseudonyms depend on the original and a secret alone, so every run
with one secret gives the same ones and no list of them is kept. The secret
reaches the tasks inside the Python function that uses it: as a constant of
the plan it would show in query plans and event logs.
"""

from __future__ import annotations

import hmac
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import WHITESPACE_CLASS, WORD_PATTERN
from logweave.operators import parse

# Everything before the client address, the fourth word of a line, and the address up to its port.
_SPACE = "[" + WHITESPACE_CLASS + "]"
_CLIENT = f"^({_SPACE}*(?:{WORD_PATTERN}{_SPACE}+){{3}}(?:tcp:|udp:)?+)([^{WHITESPACE_CLASS}]*(?=:)|{WORD_PATTERN})"
_USER_PART = f"(?<![^{WHITESPACE_CLASS}])email:"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = re.compile(rf"{_OCTET}(?:\.{_OCTET}){{3}}")
_ROUNDS = 10
_REMEMBERED = 100_000


def pseudonymize_lines(log: DataFrame, secret: bytes) -> DataFrame:
    """The accepted and rejected lines, one per ``line_id``, with pseudonyms in ``value``.

    The client address loses neither its protocol prefix nor its port: an IPv4
    address becomes another one, any other text one without a colon. Every
    word after a line's first ``email:`` becomes another word. All else stays,
    white space included. Other lines may hold anything and are left out.
    """
    kept = parse.accepted() | F.array_contains("tokens", "rejected")
    lines = parse.dedupe_replayed_lines(parse.tokenize_lines(log).where(kept).drop("tokens"))
    halves = F.split("value", _USER_PART, 2)
    parts = lines.select("*", F.get(halves, F.lit(0)).alias("_head"), F.get(halves, F.lit(1)).alias("_user"))
    parts = parts.select("*", F.regexp_extract("_head", _CLIENT, 1).alias("_before"), F.regexp_extract("_head", _CLIENT, 2).alias("_client"))
    replaced = parts.select("*", _pseudonyms(secret)("_client", "_user").alias("_new"))
    rest = F.substring("_head", F.length("_before") + F.length("_client") + 1, F.length("_head"))
    user = F.when(F.col("_user").isNotNull(), F.concat(F.lit("email:"), F.col("_new.user"))).otherwise("")
    value = F.concat("_before", "_new.client", rest, user)
    return replaced.select(*[value.alias(c) if c == "value" else F.col(c) for c in log.columns])


def _pseudonyms(secret: bytes):
    """A function of the columns client address and user part that returns both with pseudonyms."""
    if not secret:
        raise ValueError("pseudonyms need a secret that isn't empty")

    @F.pandas_udf("client string, user string")
    def replace(clients: pd.Series, users: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "client": clients.map({c: client_pseudonym(c, secret) for c in clients.unique()}),
            "user": users.map({u: re.sub(r"\S+", lambda m: user_pseudonym(m[0], secret), u) for u in users.dropna().unique()})})

    return replace


@lru_cache(_REMEMBERED)
def user_pseudonym(word: str, secret: bytes) -> str:
    """A word of 33 letters and digits."""
    return "u" + hmac.digest(secret, b"user " + word.encode(), "sha256").hex()[:32]


@lru_cache(_REMEMBERED)
def client_pseudonym(address: str, secret: bytes) -> str:
    """Another IPv4 address for an IPv4 address, a word without a colon for any other text, nothing for nothing.

    A keyed Feistel network over the two halves of an IPv4 address permutes
    all of them, so no two addresses share a pseudonym.
    """
    if not _IPV4.fullmatch(address):
        return address and "c" + hmac.digest(secret, b"client " + address.encode(), "sha256").hex()[:32]
    number = bytes(map(int, address.split(".")))
    left, right = number[:2], number[2:]
    for k in range(_ROUNDS):
        mask = hmac.digest(secret, b"address %d " % k + right, "sha256")
        left, right = right, bytes(a ^ b for a, b in zip(left, mask))
    return ".".join(map(str, left + right))
