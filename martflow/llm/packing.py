"""Best-fit packing of tokenised documents into sequences of one length.

Documents are encoded, closed with an end mark and, if too long for a sequence,
cut into pieces, of which all but the first are full.  A full piece is a sequence
of its own.  The others are dealt to shards, and each shard is packed with
a fixed number of open sequences.  A bitset holds which amounts of free space the open
sequences have, so the tightest one that fits is found with one shift; when
another has to be opened beyond the limit, the fullest closes first.  Pieces
come longest first, and a shard holds few enough that seldom any has to close early.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.frames import whole_texts

#: Open sequences of a packer.
OPEN = 1 << 16
#: Pieces that a shard holds on average.
SHARD = 1 << 16
#: How byte-level tokenizers with this kind of vocabulary split a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, place long, ids binary"

_encoders: dict[str, Callable[[str], np.ndarray]] = {}


def encoder(tokenizer_file: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text, as the tokenizer in ``tokenizer_file`` gives them.

    Beside a byte-level tokenizer there may be its vocabulary as ranks, under the
    same name with the ending ``.tiktoken``; the ids are the same and come about four times as fast.
    """
    ranks_file = os.path.splitext(tokenizer_file)[0] + ".tiktoken"
    if not os.path.exists(ranks_file):
        from tokenizers import Tokenizer

        whole = Tokenizer.from_file(tokenizer_file)
        whole.no_truncation()
        whole.no_padding()
        return lambda text: np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(tokenizer_file, encoding="utf-8") as described:
        marks = {token["content"]: token["id"] for token in json.load(described)["added_tokens"]}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=marks)
    return lambda text: fast.encode_to_numpy(text, allowed_special="all")


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of each document: ``doc_id, piece, start, length, ids_crc32, place, ids``.

    ``ids`` are little-endian unsigned 32-bit integers, ``start`` counts the
    document's ids before the piece, and ``place`` is a number that no other piece has.  A null or
    empty text has only the end mark; repeated rows each give pieces; a null id stays null.
    ``place`` depends on how the rows are split into tasks, so write the pieces before using them twice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoders.get(tokenizer_file) or _encoders.setdefault(tokenizer_file, encoder(tokenizer_file))
        place = TaskContext.get().partitionId() << 36
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                for name, written in zip(part["doc_id"].to_pylist(), part["text"]):
                    ids = np.append(encode(written.as_py()), end_id).astype("<u4")
                    ends = range(len(ids) % size or size, len(ids) + 1, size)
                    for piece, end in enumerate(ends):
                        start = max(0, end - size) if piece else 0
                        cut = ids[start:end].tobytes()
                        rows.append((name, piece, start, end - start, zlib.crc32(cut), place, cut))
                        place += 1
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids_crc32", "place", "ids"])

    return whole_texts(docs, doc_id, text).mapInArrow(run, _PIECES)


def best_fit(lengths: list[int], size: int, most_open: int = OPEN) -> tuple[list[int], list[int]]:
    """Sequence and offset of each piece, in the order in which they come."""
    free_with = [[] for _ in range(size + 1)]  # open sequences by their free space
    spaces = opened = made = 0  # bit f of spaces: some open sequence has f free
    sequences, offsets = [], []
    for length in lengths:
        fitting = spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = free_with[free].pop()
            spaces ^= (not free_with[free]) << free
        else:
            if opened == most_open:
                fullest = (spaces & -spaces).bit_length() - 1
                free_with[fullest].pop()
                spaces ^= (not free_with[fullest]) << fullest
                opened -= 1
            free, sequence = size, made
            made += 1
            opened += 1
        sequences.append(sequence)
        offsets.append(size - free)
        if free > length:
            free_with[free - length].append(sequence)
            spaces |= 1 << (free - length)
        else:
            opened -= 1
    return sequences, offsets


def pack_pieces(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Where each of the written ``pieces`` goes: its columns but ``ids``, with ``sequence_id`` and ``offset``.

    Every piece is placed once; the pieces of a sequence adjoin from offset 0 on and
    hold ``size`` tokens at most.  Only numbers are shuffled, not tokens.
    """
    pieces = pieces.drop("ids")
    full, short = pieces.where(F.col("length") >= size), pieces.where(F.col("length") < size)
    shards = -(-short.count() // SHARD) or 1

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("place", "ascending")])
        sequences, offsets = best_fit(rows["length"].to_pylist(), size)
        first = rows["shard"][0].as_py() << 32
        return rows.drop_columns(["shard"]).append_column("sequence_id", pa.array(np.array(sequences, np.int64) + first)).append_column("offset", pa.array(offsets, pa.int64()))

    kinds = ", ".join(f"{c} {t}" for c, t in pieces.dtypes)
    packed = short.withColumn("shard", F.pmod(F.xxhash64("place"), F.lit(shards))).groupBy("shard").applyInArrow(pack, f"{kinds}, sequence_id long, offset long")
    alone = full.withColumns({"sequence_id": -1 - F.col("place"), "offset": F.lit(0).cast("long")})
    return packed.unionByName(alone)


def packed_sequences(pieces: DataFrame, packed: DataFrame) -> DataFrame:
    """The sequences themselves, as ``sequence_id, n_tokens, ids, pieces``.

    ``pieces`` are those that ``packed`` places, with their ``ids``; the column ``pieces`` tells
    where each document's part begins, so that attention can stop there.
    """
    placed = packed.select("place", "sequence_id", "offset").join(pieces, "place")
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids")))
    joined = F.expr("aggregate(parts, binary(''), (all, part) -> concat(all, part.ids))")
    spans = F.transform("parts", lambda p: F.struct(p["offset"].alias("offset"), p["length"].alias("length"), p["doc_id"].alias("doc_id"), p["piece"].alias("piece")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("n_tokens")).select("sequence_id", "n_tokens", joined.alias("ids"), spans.alias("pieces"))
