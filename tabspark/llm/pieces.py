"""SentencePiece encoding and decoding by suffix-array matching.

The distinct words of a batch are put end to end and indexed by a suffix array.  A binary search for
every vocabulary piece gives the range of suffixes that begin with it, and so all places where it
occurs.  Text between two places that no edge spans is a stretch of its own.  Edges are sorted by
stretch and rank, and then relaxed: in each round every stretch takes its best edge that joins two
neighbouring symbols, which is how byte-pair pieces are merged, until none has one left.

Words can be encoded one by one because no piece has a blank behind another character.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tabspark.session import ship_package, table_path

MODEL = "piece_bpe_32k.model"
BLANK = "▁"
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
#: Words whose ids a task remembers, and characters that are indexed at once.
REMEMBERED, INDEXED_CHARS = 400_000, 1 << 20
#: Stretches beyond this length would need too many rounds; a queue of edges takes them one by one.
LONG_STRETCH = 256
PREFIX = 3
#: Stands between words; beyond all code points, so it is in no text and no piece.
GAP = 0x110000


class PieceTable:
    """Ids of pieces, of single characters and of raw bytes, in the order of merging."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        pieces = {i: model.id_to_piece(i) for i in ids}
        self.single = {p: i for i, p in pieces.items() if len(p) == 1}
        self.raw = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        long = sorted((i for i in ids if len(pieces[i]) > 1), key=lambda i: (-model.get_score(i), i))
        self.ids = np.array(long, np.int64)
        self.sizes = np.array([len(pieces[i]) for i in long])
        self.width = int(self.sizes.max()) + 1
        self.chars = np.zeros((len(long), self.width), np.uint32)
        for row, i in enumerate(long):
            self.chars[row, :self.sizes[row]] = np.frombuffer(pieces[i].encode("utf-32-le"), np.uint32)
        self.spelled = [model.id_to_piece(i).replace(BLANK, " ").encode() for i in range(len(model))]
        for byte, i in enumerate(self.raw):
            self.spelled[i] = bytes([byte])

    def _suffix_keys(self, chars: np.ndarray) -> list[np.ndarray]:
        """For each row of up to ``width`` characters, integers that compare as the row does."""
        wide = -(-self.width // PREFIX) * PREFIX
        padded = np.zeros((len(chars), wide), np.uint64)
        padded[:, :self.width] = chars
        return [(padded[:, i] << np.uint64(42)) | (padded[:, i + 1] << np.uint64(21)) | padded[:, i + 2] for i in range(0, wide, PREFIX)]

    def edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of pieces in ``text`` (code points, ``GAP`` between words): start and piece row."""
        n = len(text)
        padded = np.r_[text, np.zeros(self.width + PREFIX, np.uint32)].astype(np.uint64)
        three = (padded[:-2] << np.uint64(42)) | (padded[1:-1] << np.uint64(21)) | padded[2:]
        order = np.argsort(three[:n], kind="stable")
        wanted = self._suffix_keys(self.chars)
        sizes = self.sizes
        low = np.zeros(len(sizes), np.int64)
        high = np.full(len(sizes), n, np.int64)
        # Refine the ranges three characters at a time.  Suffixes inside a range are put in order of
        # their next characters only where a longer piece still has to be told from others.
        starts, rows, level = [], np.arange(len(sizes)), 0
        while len(rows):
            keys = three[order + level * PREFIX]
            left = np.minimum(sizes[rows] - level * PREFIX, PREFIX)
            mask = np.uint64((1 << 63) - 1) << (np.uint64(21) * (PREFIX - left).astype(np.uint64))
            first = wanted[level][rows] & mask
            last = first | ~mask & np.uint64((1 << 63) - 1)
            low[rows], high[rows] = self._ranges(keys, low[rows], high[rows], first, last)
            alive = high[rows] > low[rows]
            done = alive & (sizes[rows] <= (level + 1) * PREFIX)
            counts = (high - low)[rows[done]]
            at = np.repeat(low[rows[done]] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            starts.append((order[at], np.repeat(rows[done], counts)))
            rows = rows[alive & ~done]
            level += 1
            if len(rows):
                order, low, high = self._refined(order, three, level, rows, low, high)
        return np.concatenate([s for s, _ in starts]), np.concatenate([r for _, r in starts])

    @staticmethod
    def _ranges(keys, low, high, first, last):
        """Binary search in many sorted ranges of ``keys`` at once."""
        found = []
        for target, beyond in ((first, False), (last, True)):
            a, b = low.copy(), high.copy()
            while (open_ := a < b).any():
                mid = (a + b) // 2
                value = keys[np.minimum(mid, len(keys) - 1)]
                up = open_ & ((value <= target) if beyond else (value < target))
                a, b = np.where(up, mid + 1, a), np.where(open_ & ~up, mid, b)
            found.append(a)
        return found

    @staticmethod
    def _refined(order, three, level, rows, low, high):
        """The suffixes of the open ranges alone, each range in order of its next characters."""
        ranges, back = np.unique(np.stack([low[rows], high[rows]]), axis=1, return_inverse=True)
        counts = ranges[1] - ranges[0]
        ends = np.cumsum(counts)
        at = np.repeat(ranges[0] - ends + counts, counts) + np.arange(counts.sum())
        group = np.repeat(np.arange(len(counts)), counts)
        inner = order[at]
        sort = np.lexsort((three[inner + level * PREFIX], group))
        low, high = low.copy(), high.copy()
        low[rows], high[rows] = (ends - counts)[back.reshape(-1)], ends[back.reshape(-1)]
        return inner[sort], low, high

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as 32-bit integers."""
        sizes = np.array([len(w) for w in words])
        begins = np.cumsum(sizes + 1) - sizes - 1
        text = np.full(sizes.sum() + len(words), GAP, np.uint32)
        chars = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32)
        text[np.arange(len(chars)) + np.repeat(np.arange(len(words)), sizes)] = chars
        start, row = self.edges(text)
        end = start + self.sizes[row]
        spans = np.zeros(len(text) + 1, np.int64)
        np.add.at(spans, start + 1, 1)
        np.add.at(spans, end, -1)
        cuts = np.cumsum(spans) == 0
        stretch = np.cumsum(cuts)[start]
        # Rows are in the order of merging, and of equal pieces the first in the text goes first.
        order = np.lexsort((start, row, stretch))
        start, end, row, stretch = start[order], end[order], row[order], stretch[order]
        following = np.arange(1, len(text) + 2)
        piece = np.full(len(text), -1, np.int64)
        bounds = np.flatnonzero(cuts)
        long = np.flatnonzero(np.diff(bounds) > LONG_STRETCH)
        if len(long):
            for i in long:
                a, b = np.searchsorted(stretch, [i + 1, i + 2])
                self._merge_queue(start[a:b], end[a:b], row[a:b], following, piece)
            keep = ~np.isin(stretch, long + 1)
            start, end, row, stretch = start[keep], end[keep], row[keep], stretch[keep]
        while len(start):
            best = np.flatnonzero(following[following[start]] == end)
            if not len(best):
                break
            best = best[np.r_[True, stretch[best][1:] != stretch[best][:-1]]]
            a, b = start[best], end[best]
            middle = following[a]
            following[a] = b
            # A start that was merged away points nowhere, so that no edge fits there again.
            following[middle] = len(text) + 1
            piece[a] = self.ids[row[best]]
            live = np.zeros(len(bounds) + 1, bool)
            live[stretch[best]] = True
            keep = live[stretch] & (following[start] <= len(text))
            keep[best] = False
            start, end, row, stretch = start[keep], end[keep], row[keep], stretch[keep]
        opens = np.r_[following[:len(text)] <= len(text), True]
        alone = opens[:-1] & (piece < 0) & (text != GAP)
        points, back = np.unique(text[alone], return_inverse=True)
        known = np.array([self.single.get(chr(c), -1) for c in points])
        piece[alone] = known[back]
        kept = np.flatnonzero(opens[:-1] & (text != GAP))
        ids = piece[kept]
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):
            # Characters outside the vocabulary become their UTF-8 bytes.
            raw = [[self.raw[b] for b in chr(text[kept[i]]).encode("utf-8", "replace")] for i in unknown]
            times = np.ones(len(ids), np.int64)
            times[unknown] = [len(x) for x in raw]
            kept, ids = np.repeat(kept, times), np.repeat(ids, times)
            ids[ids < 0] = np.concatenate(raw)
        cut = np.searchsorted(kept, begins)
        ids, ends = ids.astype(np.int32).tobytes(), np.r_[cut[1:], len(ids)]
        return [ids[4 * a:4 * b] for a, b in zip(cut, ends, strict=True)]

    def _merge_queue(self, start, end, row, following, piece):
        """Merge one long stretch with a queue of its edges, best first."""
        by_start: dict[int, list[tuple[int, int]]] = {}
        by_end: dict[int, list[tuple[int, int]]] = {}
        for a, b, r in zip(start.tolist(), end.tolist(), row.tolist(), strict=True):
            by_start.setdefault(a, []).append((b, r))
            by_end.setdefault(b, []).append((a, r))
        nowhere = len(following)
        queue = [(r, a, b) for a, b, r in zip(start.tolist(), end.tolist(), row.tolist(), strict=True) if b == a + 2]
        heapq.heapify(queue)
        while queue:
            r, a, b = heapq.heappop(queue)
            middle = int(following[a])
            if middle >= nowhere or middle >= b or following[middle] != b:
                continue
            following[a], following[middle] = b, nowhere
            piece[a] = self.ids[r]
            # The new symbol may fit together with the one after it or the one before it.
            for c, rank in by_start.get(a, ()):
                if following[b] == c:
                    heapq.heappush(queue, (rank, a, c))
            for c, rank in by_end.get(b, ()):
                if c < a and following[c] == a:
                    heapq.heappush(queue, (rank, c, b))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the blank that encoding puts in front."""
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@cache
def piece_table(path: str) -> PieceTable:
    return PieceTable(path)


def _words(text: str) -> list[str]:
    """The text's words with the blanks before them, the first one's included."""
    return WORD.findall(BLANK + text.replace(" ", BLANK)) if text else []


def _encode_rows(path: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = piece_table(path), {}
        for whole in batches:
            for low in range(0, len(whole), 1000):
                batch = whole.slice(low, 1000)
                texts = [_words(text.as_py() or "") for text in batch.column("text")]
                fresh = list({w for text in texts for w in text}.difference(known))
                if len(known) + len(fresh) > REMEMBERED:
                    known = {}
                    fresh = list({w for text in texts for w in text})
                group, size = [], 0
                for i, word in enumerate(fresh):
                    group.append(word)
                    size += len(word) + 1
                    if size >= INDEXED_CHARS or i == len(fresh) - 1:
                        known.update(zip(group, table.encode_words(group), strict=True))
                        group, size = [], 0
                ids = [b"".join(map(known.__getitem__, text)) for text in texts]
                ends = np.r_[0, np.cumsum([len(x) // 4 for x in ids])].astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.record_batch({name: batch.column(name) for name in batch.schema.names if name != "text"}
                                      | {"ids": pa.ListArray.from_arrays(pa.array(ends), flat)})
    return rows


def _model_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``ids``, the SentencePiece ids of each whole text.

    Null and empty texts have none.  Each row is encoded for itself; all other columns are ignored.
    ``tokenizer_dir`` holds the model on every executor, by default ``TOKENIZER_DIR``.
    """
    ship_package(docs.sparkSession)
    schema = StructType([*docs.select(*keep).schema, StructField("ids", ArrayType(IntegerType()))])
    return docs.select(*keep, "text").mapInArrow(_encode_rows(_model_path(tokenizer_dir)), schema)


def decode_ids(encoded: DataFrame, tokenizer_dir: str | None = None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``text``, read back from ``ids``; null ids are an empty text.

    Encoding keeps texts as they are, but for the block character U+2581, which stands for a blank.
    """
    ship_package(encoded.sparkSession)
    path = _model_path(tokenizer_dir)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = piece_table(path).decode
        for batch in batches:
            texts = [decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch.column("ids")]
            yield pa.record_batch({name: batch.column(name) for name in keep} | {"text": pa.array(texts, pa.string())})
    schema = StructType([*encoded.select(*keep).schema, StructField("text", StringType())])
    return encoded.select(*dict.fromkeys([*keep, "ids"])).mapInArrow(rows, schema)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every corpus document, and whether decoding them gives its text again (``restored``)."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    docs = docs.select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    decoded = decode_ids(encode_texts(docs, keep=("doc_id", "text_sha256")), keep=("doc_id", "text_sha256", "ids"))
    return decoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", (F.sha2("text", 256) == F.col("text_sha256")).alias("restored"))
