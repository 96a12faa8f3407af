"""Token counts of the sections of a text, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the text that a model
sees. Here each text is encoded once, every token gets its span in the text,
and the spans are joined with the sections by interval. A token that crosses
a boundary belongs to the section that holds its first byte, so the counts of
a text's sections always add up to its tokens.

A section is a line with its line feed. Null and empty texts have one section
without tokens. Repeated rows are counted once each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.tokens import shared_encoder
from logweave.llm.words import memory_returned, text_batches

SECTIONS = "doc_id long, section int, start long, end long, n_tokens long, crossing_tokens long"


def section_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, section, start, end, n_tokens, crossing_tokens`` of every section.

    ``start`` and ``end`` count characters; ``crossing_tokens`` are those of
    ``n_tokens`` that reach into the next section.
    """

    @memory_returned
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        for batch in batches:
            for first, last in text_batches(batch["text"], 1 << 19):
                part = batch.slice(first, last - first)
                texts = [t or "" for t in part["text"].to_pylist()]
                found = [_sections(np.frombuffer(t.encode(), np.uint8), encoder.widths[np.frombuffer(i, "<u4")])
                         for t, i in zip(texts, encoder.ids(texts))]
                sizes = [f.shape[1] for f in found]
                columns = np.concatenate(found, axis=1)
                doc_ids = part["doc_id"].take(pa.array(np.repeat(np.arange(len(texts)), sizes)))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(columns[0], pa.int32()), *[pa.array(c) for c in columns[1:]]],
                    ["doc_id", "section", "start", "end", "n_tokens", "crossing_tokens"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, SECTIONS)


def _sections(data: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Columns ``section, start, end, n_tokens, crossing_tokens`` of one text."""
    ends = np.flatnonzero(data == 10) + 1
    if not len(ends) or ends[-1] < len(data):
        ends = np.append(ends, len(data))
    token_ends = np.cumsum(widths)
    owner = np.searchsorted(ends, token_ends - widths, "right")
    crossing = token_ends > ends[np.minimum(owner, len(ends) - 1)]
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[ends]
    return np.stack([np.arange(len(ends)), np.concatenate([[0], characters[:-1]]), characters,
                     np.bincount(owner, minlength=len(ends)), np.bincount(owner, crossing, minlength=len(ends)).astype(int)])
