"""Pack documents into fixed-length training sequences.

A document longer than a sequence is cut into full pieces and a rest.  Pieces
above one third of the capacity are large: at most two of them fit together, so
they are matched greedily, each with the longest large partner that still fits.
Smaller pieces then go, longest first, where the least room is left over.

Only lengths matter for this, and there are at most ``capacity`` different
ones.  The plan is therefore made on the table of how many pieces have each
length - the same size for a thousand documents and for a trillion - in bulk
steps such as "the next 5,000 pieces of length 700 go to sequences 12,000 to
16,999 at offset 3,100".  Pieces find their place by their rank among those of
their length; nothing is sorted or gathered as a whole.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from struct import pack
from typing import NamedTuple
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.llm.tables import written

PIECES = "doc_id long, piece int, start long, length long, ids binary"
# Distinct words whose token ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 600_000
# Byte-level vocabularies name bytes that cannot be printed by the characters from 256 on.
BYTE_NAMES = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
_PUNCTUATION = ".,!?;:|%&$*#"


class Run(NamedTuple):
    """Pieces ``first`` onwards of one length: ``each`` per sequence from ``sequence`` on, starting at ``offset``."""

    length: int
    first: int
    sequence: int
    each: int
    offset: int


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks that a worker process runs."""
    return WordEncoder(definition)


class WordEncoder:
    """Token ids of texts, looked up by word.

    The vocabulary splits at white space and between letters and punctuation, so
    a word's ids do not depend on its neighbours and are worked out once.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model, self.normalizer, self.split = self.tokenizer.model, self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.known: dict[str, bytes] = {}

    def _ids(self, word: str) -> bytes:
        """Token ids of one word, by the steps of the tokenizer without what it keeps for whole texts."""
        if "<|" in word:  # perhaps a special token
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif word.isalpha() and (word.isascii() or word.islower() and is_normalized("NFC", word)):
            ids = [token.id for token in self.model.tokenize(word.encode().decode("latin-1").translate(BYTE_NAMES))]
        else:
            parts = self.split.pre_tokenize_str(self.normalizer.normalize_str(word))
            ids = [token.id for part, _ in parts for token in self.model.tokenize(part)]
        return pack(f"<{len(ids)}I", *ids)

    def _remembered(self, part: str) -> bytes:
        if (ids := self.known.get(part)) is None:
            ids = self.known[part] = self._ids(part)
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed little-endian unsigned 32-bit numbers."""
        split = [t.encode().split() for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        own = {}
        for raw in set().union(*split):
            if not raw.isascii() or b"<|" in raw:  # accents can change what lower case and punctuation are
                own[raw] = self._remembered(raw.decode())
                continue
            word = raw.lower().decode()
            stem = word.rstrip(_PUNCTUATION)
            # Most words also occur with a comma or a full stop.
            apart = stem != word and stem and stem[-1].isalnum() and "'" not in word
            own[raw] = self._remembered(stem) + self._remembered(word[len(stem):]) if apart else self._remembered(word)
        return [b"".join(map(own.__getitem__, words)) for words in split]


def tokenized_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity``.

    ``tokenizer_json`` is the definition itself, sent along with the tasks.  The
    ids are packed little-endian unsigned 32-bit numbers and end with ``end_id``.
    A null or empty text gives one piece that holds only ``end_id``.
    """
    end = np.array([end_id], "<u4").tobytes()
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(definition.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                rows = []
                for doc_id, ids in zip(part["doc_id"], encoder.encode([t or "" for t in part["text"]])):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        own = ids[4 * start:4 * (start + capacity)]
                        rows.append((doc_id, piece, start, len(own) // 4, own))
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


def plan_runs(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where the pieces of each length go; ``counts`` has the number of pieces by length."""
    left = {n: c for n, c in counts.items() if c > 0}
    if left and (min(left) < 1 or max(left) > capacity):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    placed = dict.fromkeys(left, 0)
    runs: list[Run] = []
    rooms: dict[int, list[tuple[int, int]]] = {}  # by room left: (first sequence, sequences)
    sizes: list[int] = []
    sequences = 0

    def put(length: int, pieces: int, sequence: int, each: int, offset: int) -> None:
        runs.append(Run(length, placed[length], sequence, each, offset))
        placed[length] += pieces
        left[length] -= pieces

    def keep(room: int, sequence: int, n: int) -> None:
        if room and n:
            if room not in rooms:
                rooms[room] = []
                insort(sizes, room)
            rooms[room].append((sequence, n))

    large = sorted(n for n in left if 3 * n > capacity)
    for length in reversed(large):
        while left[length]:
            partner = next((p for p in reversed(large) if p <= min(length, capacity - length) and left[p] > (p == length)), None)
            if partner is None:
                n = left[length]
                put(length, n, sequences, 1, 0)
                keep(capacity - length, sequences, n)
            elif partner == length:
                n = left[length] // 2
                put(length, 2 * n, sequences, 2, 0)
                keep(capacity - 2 * length, sequences, n)
            else:
                n = min(left[length], left[partner])
                put(length, n, sequences, 1, 0)
                put(partner, n, sequences, 1, length)
                keep(capacity - length - partner, sequences, n)
            sequences += n

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                room, first, n = capacity, sequences, -(-left[length] // (capacity // length))
                sequences += n
            else:
                room = sizes[at]
                first, n = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room], sizes[at]
            each = room // length
            full = min(n, left[length] // each)
            if full:
                put(length, full * each, first, each, capacity - room)
                keep(room - each * length, first, full)
            if full < n and left[length]:
                rest = left[length]
                put(length, rest, first + full, rest, capacity - room)
                keep(room - rest * length, first + full, 1)
                full += 1
            keep(room, first + full, n - full)
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    All other columns pass through, and repeated rows get a place each.  An empty
    table stays empty.  Places within a sequence start at 0 and leave no gap.
    """
    spark = pieces.sparkSession
    numbered = written(pieces.select(F.struct("*").alias("row"), F.col("length").cast("long").alias("size"), F.monotonically_increasing_id().alias("nr")), "pieces")
    numbered = numbered.withColumn("part", F.shiftright("nr", 33))
    counts = numbered.groupBy("size", "part").count()
    by_size = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("count").alias("n")).collect()}
    runs = sorted(plan_runs(by_size, capacity))
    table = spark.sparkContext.broadcast(np.array(runs, dtype=np.int64).reshape(-1, 5))

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, first, sequence, each, offset = table.value.T
        # Runs are ordered by length and first rank; 2^44 is above any rank of one length.
        run = np.searchsorted((length << 44) + first, (size.to_numpy() << 44) + rank.to_numpy(), side="right") - 1
        nth = rank.to_numpy() - first[run]
        return pd.DataFrame({"sequence_id": sequence[run] + nth // each[run], "offset": offset[run] + nth % each[run] * size.to_numpy()})

    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("size", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("size", "part").orderBy("nr")
    ranked = numbered.withColumn("nth", F.row_number().over(within) - 1).join(starts, ["size", "part"])
    placed = ranked.select("row", place("size", F.col("nth") + F.col("before")).alias("place"))
    return placed.select(*[F.col("row").getField(c).alias(c) for c in pieces.columns if c not in ("sequence_id", "offset")], "place.sequence_id", "place.offset")
