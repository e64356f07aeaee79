"""Byte-pair encoding and decoding of whole corpora with reuse of repeated text.

A text is cut where a rolling hash of the preceding code points says so.  The
cuts depend on the content alone, so a passage that many documents share is cut
alike in all of them, and each worker encodes such a chunk once.  Inside a new
chunk the same holds for its words.  A cut may fall inside a word and change
its tokens; the join is then encoded anew from the last white space before the
cut to the first one after it, further if a chunk has none.  White space always
separates words for the tokenizers supported here, so from there on the old and
the new tokens agree and the result equals that of encoding the text in one go.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martflow.llm.frames import small_batches, tidy, whole_texts
from martflow.llm.kernels import code_points

_GEAR = np.random.default_rng(17).integers(0, 1 << 32, 256, dtype=np.uint32)
_WINDOW = 16


def cuts(text: str, mean: int = 1024) -> list[int]:
    """Ends of the chunks of ``text``, about ``mean`` code points (a power of two) apart."""
    h = _GEAR[code_points(text) & 255]
    width = 1
    while width < _WINDOW:  # windows of twice the width from two neighbours
        wide = h.copy()
        wide[width:] += h[:-width] << np.uint32(width)
        h, width = wide, 2 * width
    ends = (np.flatnonzero((h >> np.uint32(8)) & np.uint32(mean - 1) == 0) + 1).tolist()
    return ends if ends and ends[-1] == len(text) else [*ends, len(text)]


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers chunks and words it has met.

    ``max_words`` and ``max_chunks`` bound its memory; beyond them it starts afresh.
    The tokenizer has to drop white space, as those do that mark word ends.
    """

    def __init__(self, path: str, max_words: int = 1_000_000, max_chunks: int = 16_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._ids("a b\nc") != self._ids("a") + self._ids("b") + self._ids("c"):
            raise ValueError(f"{path}: white space is part of its tokens, so chunks can't be joined at white space")
        #: Marks that this tokenizer sets apart from a letter before them.
        self.marks = tuple(m for m in ".," if self._ids(f"ab{m}") == self._ids("ab") + self._ids(m))
        self.max_words, self.max_chunks = max_words, max_chunks
        self.words: dict[str, bytes] = {"": b""}
        self.chunks: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, new: set[str]) -> None:
        """Encode words not met before, many in one call; their offsets tell whose the tokens are."""
        marked = [w for w in new if w.endswith(self.marks) and w[-2:-1].lower().isalpha()]
        todo = list(new.difference(marked).union(w[:-1] for w in marked).union(self.marks).difference(self.words))
        groups = [todo[i:i + 256] for i in range(0, len(todo), 256)]
        for group, found in zip(groups, self.tokenizer.encode_batch(["\n".join(g) for g in groups], add_special_tokens=False)):
            ids, starts = np.array(found.ids, "<u4").tobytes(), [a for a, _ in found.offsets]
            ends = np.cumsum([len(w) + 1 for w in group])
            at = (4 * np.searchsorted(starts, ends)).tolist()
            self.words.update(zip(group, (ids[a:b] for a, b in zip([0, *at], at))))
        self.words.update((w, self.words[w[:-1]] + self.words[w[-1]]) for w in marked)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        if len(self.words) > self.max_words:
            self.words = {"": b""}
        if len(self.chunks) > self.max_chunks:
            self.chunks = {}
        plans = [list(self._spans(t)) for t in texts]
        split = {s: s.replace("\n", " ").split(" ") for plan in plans for s, _ in plan if s not in self.chunks}
        self._learn({w for words in split.values() for w in words if w not in self.words})
        known = self.words.__getitem__
        made = {s: b"".join(map(known, words)) for s, words in split.items()}
        out = [b"".join([made[s] if s in made else self.chunks[s] for s, _ in plan]) for plan in plans]
        self.chunks.update((s, made[s]) for plan in plans for s, joined in plan if not joined and s in made)
        return out

    @staticmethod
    def _spans(text: str) -> Iterator[tuple[str, bool]]:
        """The text in order: insides of chunks, and joins (True) around the cuts, split at white space."""
        begin, open_from = 0, 0
        for end in cuts(text):
            head = min((i for i in (text.find(" ", begin, end), text.find("\n", begin, end)) if i >= 0), default=-1)
            if head >= 0:
                tail = max(text.rfind(" ", begin, end), text.rfind("\n", begin, end))
                yield text[open_from:head], True
                if tail > head:
                    yield text[head + 1:tail], False
                open_from = tail + 1
            begin = end
        yield text[open_from:], True


_encoders: dict[str, ChunkEncoder] = {}


def encode_documents(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids and decoded text of each row: ``doc_id, n_tokens, ids, decoded, ids_sha256, decoded_sha256``.

    ``ids`` are little-endian unsigned 32-bit integers.  No row depends on another,
    so nothing is shuffled.  A null or empty text has no tokens and decodes to an
    empty text; repeated rows each give a row; a null id stays null.  Every executor
    has to reach ``tokenizer_file``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        coder = _encoders.get(tokenizer_file) or _encoders.setdefault(tokenizer_file, ChunkEncoder(tokenizer_file))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = coder.encode(part["text"].to_pylist())
                decoded = coder.tokenizer.decode_batch([np.frombuffer(x, "<u4").tolist() for x in ids], skip_special_tokens=False)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.string()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                    pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded], pa.string()),
                ], ["doc_id", "n_tokens", "ids", "decoded", "ids_sha256", "decoded_sha256"])

    small_batches(docs.sparkSession)
    return whole_texts(docs, doc_id, text).mapInArrow(tidy(run), "doc_id long, n_tokens long, ids binary, decoded string, ids_sha256 string, decoded_sha256 string")
