"""Secrets in texts, also those hidden in nested URL, Unicode, base64 and compressed layers.

Every text is scanned for assigned passwords and tokens (``assign``), access
keys (``access``) and long hexadecimal keys (``hex``). Then a worklist
unwraps what looks encoded: each decoded layer is scanned in turn and may
hold further layers, until nothing is left. A layer is not opened again where
the same content was found at the same place before, so cycles end while each
copy of an encoded secret is reported.

Each decoded character keeps the span of the original text it came from, so
every secret is reported by where it stands in the text itself. Compressed
layers map to their whole encoded span. They are unpacked as often as they were
packed and scanned piece by piece, whatever their size. Pieces end where no
secret or encoding can go on. Only if there is no such place in
``most_unpacked`` bytes, a piece ends within a run: its secrets are still found,
but what is compressed in it may not be, so it is reported as ``unscanned`` too.

Escapes of a line are undone from left to right, a decoded character taking part
in the next escape, so any depth of nested escapes takes one pass. Base64 may
begin anywhere in a run of its characters, after a path or a prefix, and may be
wrapped at a line length as in mails.

Unpacked bytes count as one character each. All that is searched for is ASCII,
so neither other encodings nor damaged or binary parts hide a secret. Compressed
bytes are scanned as they are too, as some texts only look compressed.

Null and empty texts hold nothing. Every row counts for itself.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.words import text_batches

KINDS = ("assign", "access", "hex")
MOST_UNPACKED = 64 << 20

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_HINT = re.compile(r"(?:passw|secret|token|api_?key)", re.I | re.A)

# No secret goes past the end of a line, so a line is decoded as a whole.
_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}")
_HEX_DIGITS = frozenset("0123456789abcdefABCDEF")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{60,}+(?:\r?\n[A-Za-z0-9+/_-]{60,}+)*+(?:\r?\n[A-Za-z0-9+/_-]++)?+")
_WIDE = re.compile(r"(?:[\x01-\x7f]\0){8,}")

_COMPRESSED = re.compile(rb"\x1f\x8b|\x78[\x01\x5e\x9c\xda]")
_MAYBE_COMPRESSED = re.compile("\x1f\x8b|x[\x01\x5e\x9c\xda]")
# The last byte that is part of neither a secret nor an encoding.
_LAST_BREAK = re.compile(rb".*[^A-Za-z0-9+/_.=\x20\"':%\\-]", re.S)
_BEFORE_BASE64 = re.compile(rb".*[^A-Za-z0-9+/_-]", re.S)
CHUNK_BYTES = 1 << 18
OVERLAP = 1 << 10

FOUND = "doc_id long, spans array<struct<kind:string,start:long,end:long,layer:string>>"
_FOUND = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(pa.struct([
    ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("layer", pa.string())])))])


def secrets(docs: DataFrame, most_unpacked: int = MOST_UNPACKED) -> DataFrame:
    """``doc_id`` and ``spans`` of each row: ``kind, start, end`` (code points, end exclusive) and ``layer``.

    ``layer`` names the encodings around a secret, such as ``url/base64``, and
    is empty for a secret in the text itself. Spans are sorted by start, then kind.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_batches(batch["text"]):
                rows = [{"doc_id": doc_id, "spans": scan_text(text or "", most_unpacked)} for doc_id, text in zip(
                    batch["doc_id"][first:last].to_pylist(), batch["text"][first:last].to_pylist())]
                yield pa.RecordBatch.from_pylist(rows, schema=_FOUND)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(scan, FOUND)


def scan_text(text: str, most_unpacked: int = MOST_UNPACKED) -> list[dict]:
    """All secrets of one text and of the layers within it."""
    spans: dict[tuple[str, int, int], str] = {}
    seen: set = set()
    # Unpacked pieces are scanned to the end one by one, so that only one of each compressed layer is held.
    scans = [_scan(text, None, "", most_unpacked, spans, seen)]
    while scans:
        piece = next(scans[-1], None)
        if piece:
            scans.append(_scan(*piece, most_unpacked, spans, seen))
        else:
            scans.pop()
    order = {kind: k for k, kind in enumerate(KINDS)}
    return [{"kind": k, "start": a, "end": b, "layer": layer} for (k, a, b), layer in sorted(
        spans.items(), key=lambda s: (s[0][1], order.get(s[0][0], len(KINDS)), s[0][2]))]


def _scan(text: str, place: tuple[int, int] | None, encodings: str, most_unpacked: int,
          spans: dict, seen: set) -> Iterator[tuple[str, tuple[int, int], str]]:
    """Add the secrets of a text and its layers to ``spans``; all of them stand at ``place`` if it is given.

    Yields what compressed layers hold, to be scanned likewise: each piece, its place and its encodings.
    """

    def is_new(layer: str | bytes, where: tuple[int, int]) -> bool:
        content = layer if isinstance(layer, bytes) else layer.encode("utf-8", "surrogatepass")
        key = type(layer), hashlib.blake2b(content, digest_size=16).digest(), where
        known = len(seen)
        seen.add(key)
        return len(seen) > known

    # Each layer: its content, the original start and end of every character (None if they are not needed), its encodings.
    # Layers within fewer encodings come first and name the secrets they share with others.
    worklist: deque[tuple[str, np.ndarray | None, np.ndarray | None, str]] = deque([(text, None, None, encodings)])
    while worklist:
        outer, starts, ends, names = worklist.popleft()
        for kind, x, y in _plain_secrets(outer):
            where = place or ((x, y) if starts is None else (int(starts[x]), int(ends[y - 1])))
            spans.setdefault((kind, *where), names)
        for name, inner, a, b in _layers(outer):
            if starts is not None:
                a, b = starts[a], ends[b - 1]
            where = place or (int(a[0]), int(b[-1]))
            if not is_new(inner, where):
                continue
            path = f"{names}/{name}".strip("/")
            if isinstance(inner, str):
                worklist.append((inner, *((a, b) if place is None else (None, None)), path))
                continue
            for piece in _unpacked(inner, most_unpacked):
                if piece is None:
                    spans.setdefault(("unscanned", *where), path)
                elif is_new(piece, where):
                    yield piece, where, path


def _plain_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    if _HINT.search(text):
        for m in _ASSIGN.finditer(text):
            if m.end(1) - m.start(1) >= 8:
                yield "assign", m.start(), m.end()
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            yield "access", m.start(), m.end()
    for m in _HEX.finditer(text):
        yield "hex", m.start(), m.end()


def _layers(text: str) -> Iterator[tuple[str, str | bytes, np.ndarray, np.ndarray]]:
    """The decoded layers right within a text, with the start and end in it of each decoded character.

    A layer of bytes is compressed and has only one start and end.
    """
    at = 0
    while escape := _ESCAPE.search(text, at):
        start, at = text.rfind("\n", 0, escape.start()) + 1, text.find("\n", escape.end())
        at = at if at >= 0 else len(text)
        name, line, a, b = _unescaped(text[start:at], start)
        yield name, line, a, b
        yield from _compressed(name, line, a, b)
    if "\0" in text:
        for m in _WIDE.finditer(text):
            first = np.arange(m.start(), m.end(), 2)
            yield "utf-16", m[0][::2], first, first + 2
    for m in _BASE64.finditer(text):
        yield from _decoded(m[0], np.arange(m.start(), m.end()))
    for m in _WRAPPED.finditer(text):
        lines = m[0].split("\n")
        if len(lines) > 1 and len({len(line) for line in lines[:-1]}) == 1:
            yield from _decoded(m[0].replace("\r", "").replace("\n", ""), np.array([k for k, c in enumerate(m[0], m.start()) if c not in "\r\n"]))


def _decoded(run: str, places: np.ndarray) -> Iterator[tuple[str, str | bytes, np.ndarray, np.ndarray]]:
    """What a run of base64 characters holds if it begins at any of the first four; ``places`` are those of its characters."""
    run = run.replace("-", "+").replace("_", "/")
    for skipped in range(4):
        # A single character after the last group of four holds no whole byte.
        size = len(run) - skipped - ((len(run) - skipped) % 4 == 1)
        if size < 12:
            return
        raw = base64.b64decode(run[skipped:skipped + size] + "=" * (-size % 4))
        # Three bytes come from four characters.
        last = np.arange(1, len(raw) + 1)
        starts, ends = places[skipped + (last - 1) * 4 // 3], places[skipped - 1 + -(-last * 4 // 3)] + 1
        text = raw.decode("latin-1")
        yield "base64", text, starts, ends
        yield from _compressed("base64", text, starts, ends)


def _compressed(name: str, text: str, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[str, bytes, np.ndarray, np.ndarray]]:
    """The first compressed data within decoded text, up to its end."""
    for m in _MAYBE_COMPRESSED.finditer(text):
        if any(_inflated([text[m.start():m.start() + OVERLAP].encode("latin-1", "replace")])):
            raw = text[m.start():].encode("latin-1", "replace")
            yield f"{name}/compressed", raw, starts[m.start():m.start() + 1], ends[-1:]
            return


def _unescaped(line: str, at: int) -> tuple[str, str, np.ndarray, np.ndarray]:
    """A line without its escapes, the kinds of these, and the start and end of what each character came from.

    Bytes beyond ASCII count as one character each.
    """
    out, starts, kinds = [], [], set()
    ends = []
    for place, c in enumerate(line, at):
        out.append(c)
        starts.append(place)
        ends.append(place + 1)
        while c in _HEX_DIGITS:
            if len(out) > 2 and out[-3] == "%" and out[-2] in _HEX_DIGITS:
                size, kind = 3, "url"
            elif len(out) > 5 and out[-6] == "\\" and out[-5] == "u" and _HEX_DIGITS.issuperset(out[-4:]):
                size, kind = 6, "unicode"
            else:
                break
            c = chr(int("".join(out[-2:] if size == 3 else out[-4:]), 16))
            kinds.add(kind)
            del out[-size + 1:], starts[-size + 1:], ends[-size + 1:]
            out[-1], ends[-1] = c, place + 1
    return "/".join(sorted(kinds, reverse=True)), "".join(out), np.array(starts), np.array(ends)


def _unpacked(raw: bytes, longest: int) -> Iterator[str | None]:
    """The content of compressed bytes in pieces, then the content of that if it is compressed as well, and so on.

    None follows a piece that ends within a run of more than ``longest`` bytes.
    """
    known, depth = set(), 0
    while True:
        depth += 1
        content: Iterable[bytes] = [raw]
        for _ in range(depth):
            content = _inflated(content)
        head, digest = bytearray(), hashlib.blake2b()

        def noted(chunks: Iterable[bytes]) -> Iterator[bytes]:
            for chunk in chunks:
                head.extend(chunk[:2] if len(head) < 2 else b"")
                digest.update(chunk)
                yield chunk

        yield from _pieces(noted(content), longest)
        # Some files unpack to themselves.
        if not _COMPRESSED.match(head) or digest.digest() in known:
            return
        known.add(digest.digest())


def _inflated(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The content of gzip or zlib data, up to where the data is damaged."""
    unpack = zlib.decompressobj(47)
    for chunk in chunks:
        for at in range(0, len(chunk), CHUNK_BYTES):
            part = chunk[at:at + CHUNK_BYTES]
            while True:
                before = unpack.copy()
                try:
                    content = unpack.decompress(part, CHUNK_BYTES)
                except zlib.error:
                    yield from _before_damage(before, part)
                    return
                if content:
                    yield content
                if unpack.eof:
                    # Another compressed file may follow.
                    part, unpack = unpack.unused_data, zlib.decompressobj(47)
                    if not part:
                        break
                else:
                    part = unpack.unconsumed_tail
                    if len(content) < CHUNK_BYTES:
                        break


def _before_damage(unpack, part: bytes) -> Iterator[bytes]:
    for k in range(len(part)):
        try:
            yield unpack.decompress(part[k:k + 1])
        except zlib.error:
            return


def _pieces(chunks: Iterable[bytes], longest: int) -> Iterator[str | None]:
    """The bytes of all chunks as texts that end where no secret or encoding can go on, or after ``longest`` bytes."""
    held, size = [], 0
    for chunk in chunks:
        end = _LAST_BREAK.match(chunk)
        if end:
            yield b"".join([*held, chunk[:end.end()]]).decode("latin-1")
            held, size = [], 0
            chunk = chunk[end.end():]
        held.append(chunk)
        size += len(chunk)
        if size > longest:
            run = b"".join(held)
            yield run.decode("latin-1")
            yield None
            # The next piece starts a little earlier, and within base64 at a group of four characters.
            before = _BEFORE_BASE64.match(run)
            start, again = before.end() if before else 0, max(0, len(run) - OVERLAP)
            held = [run[again - (again - start) % 4 if start < again else again:]]
            size = len(held[0])
    if size:
        yield b"".join(held).decode("latin-1")
