"""Recognizing IPv4 address literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions.text import as_column

# One decimal octet, 0-255, with no leading zero (a lone 0 is allowed).
_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"

# Exactly four octets joined by dots and nothing else. \z anchors at the very
# end, where $ would also accept a trailing line break.
IPV4_PATTERN = "^" + _OCTET + "(\\." + _OCTET + "){3}\\z"


def is_ipv4(col: Column | str) -> Column:
    """True when the value is a dotted-quad IPv4 literal; false for NULL.

    '0.0.0.0' and '255.255.255.255' pass; '01.2.3.4', '256.1.1.1',
    '1.2.3', '1.2.3.4.5', '198.18.0.1.' and '[2001' do not.
    """
    return F.coalesce(as_column(col).rlike(IPV4_PATTERN), F.lit(False))
