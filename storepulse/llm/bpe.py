"""Byte-level BPE encoding and decoding of whole texts.

Encoding runs the tokenizers library over Arrow batches.  Decoding reverses
the byte-to-character table of the vocabulary, so it returns the exact bytes
even where one character is spread over several tokens; ``char_offsets`` maps
token bytes back to character positions for such tokens.

Defined results: a null or empty text has no ids and decodes to no bytes.
Null ids of rows, repeated rows and further columns are kept as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .wordwise import byte_table, encoder, in_slices


@lru_cache(maxsize=4)
def token_bytes(tokenizer_file: str) -> list[bytes]:
    """The bytes of every token, by id."""
    from tokenizers import Tokenizer

    table = byte_table()
    vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=True)
    found = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        found[i] = bytes(map(table.__getitem__, token)) if all(c in table for c in token) else token.encode()
    return found


def char_offsets(pieces: list[bytes]) -> list[tuple[int, int]]:
    """First character and end of each token's characters.

    A token that holds only part of a character spans that whole character,
    so neighbouring tokens may overlap there.
    """
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    chars = np.cumsum((data & 0xC0) != 0x80)
    ends = np.cumsum([len(p) for p in pieces], dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    return [(int(chars[a]) - 1, int(chars[b - 1])) if b > a else (0, 0) for a, b in zip(starts, ends)]


def encode(documents: DataFrame, tokenizer_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
           offsets: bool = False) -> DataFrame:
    """Columns ``keep`` and ``ids`` (array of int), with ``offsets`` also the character span of each token."""
    rows = documents.select(*keep, F.col(text).cast("string").alias("_text"))
    schema = ", ".join([*(f"`{c}` {t}" for c, t in rows.drop("_text").dtypes), "ids array<int>",
                        *["offsets array<struct<start:int,end:int>>"] * offsets])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in in_slices(batches):
            found = encoder(tokenizer_file, True).encode(batch["_text"].to_pylist())
            ends = np.cumsum([0, *(len(x) // 4 for x in found)])
            flat = np.frombuffer(b"".join(found), dtype="<i4")
            columns = [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))]
            if offsets:
                table = token_bytes(tokenizer_file)
                spans = [char_offsets([table[i] for i in flat[a:b]]) for a, b in zip(ends[:-1], ends[1:])]
                columns.append(pa.array([[{"start": a, "end": b} for a, b in x] for x in spans], span))
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "ids", *["offsets"] * offsets])

    return rows.mapInArrow(run, schema)


def decode(encoded: DataFrame, tokenizer_file: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes of its ids, joined."""
    schema = ", ".join([*(f"`{c}` {t}" for c, t in encoded.dtypes), "decoded binary"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(tokenizer_file)
        for batch in in_slices(batches):
            lists = batch[ids]
            flat = lists.flatten().to_numpy()
            ends = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
            decoded = [b"".join(map(table.__getitem__, flat[a:b].tolist())) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids, joined by one space."""
    return F.sha2(F.array_join(ids.cast("array<string>"), " "), 256)
