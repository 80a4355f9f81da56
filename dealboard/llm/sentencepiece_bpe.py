"""SentencePiece encoding and decoding for vocabularies of merges.

A text is cut where no piece of the vocabulary can reach across. Within a part, an agenda
holds all adjacent pairs of symbols that form a piece; the best-scored pair is merged
first, ties from the left. The agendas of all short parts of a batch are worked off together
in NumPy. Parts seen before come from a cache. All new parts of a batch are checked against
the sentencepiece library.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealboard.llm.batches import by_size

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"


class MergeTokenizer:
    """Encodes and decodes like the library does for a merge-type model with byte fallback."""

    #: Parts in each of the cache's two generations, and the longest part that is kept.
    CACHE_PARTS, CACHE_CHARS = 200_000, 64
    #: The longest part that is merged together with others, and parts in a text for the library.
    SHORT_CHARS, CHECKED_PARTS = 32, 200

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        names = [self.library.id_to_piece(i) for i in ids]
        special = [self.library.is_control(i) or self.library.is_unknown(i) for i in ids]
        self.byte_ids = {int(names[i][3:5], 16): i for i in ids if self.library.is_byte(i)}
        bytes_of = {i: bytes([value]) for value, i in self.byte_ids.items()}
        self.ids = {names[i]: i for i in ids if not special[i] and i not in bytes_of}
        scores = {name: self.library.get_score(i) for name, i in self.ids.items()}
        places = {score: place for place, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.order = {name: places[score] for name, score in scores.items()}
        if any(SPACE in name.lstrip(SPACE) or "\n" in name for name in self.ids) or len(self.byte_ids) < 256:
            raise ValueError("the model has pieces across spaces or lines, or no byte fallback")
        if self.library.encode("a  b½") != self.library.encode("a  b") + self.library.encode("a½")[1:]:
            raise ValueError("the model changes texts before it splits them")
        self.surfaces = pa.array(
            [bytes_of.get(i, b"" if special[i] else names[i].replace(SPACE, " ").encode()) for i in ids], pa.binary()
        )
        self.parts = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n").findall
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.line_id = self.byte_ids[ord("\n")]
        self.tabulate_pairs()

    def tabulate_pairs(self) -> None:
        """Numbers all pieces and their characters, and lists every pair of them that forms a piece."""
        names = [*self.ids, *sorted(set("".join(self.ids)) - self.ids.keys())]
        numbers = {name: number for number, name in enumerate(names)}
        self.symbol_ids = np.array([self.ids.get(name, -1) for name in names], dtype=np.int32)
        self.char_symbols = np.full(0x110000, -1, dtype=np.int64)
        for name, number in numbers.items():
            if len(name) == 1:
                self.char_symbols[ord(name)] = number
        cuts = [(name, name[:cut], name[cut:]) for name in self.ids for cut in range(1, len(name))]
        rows = [
            (numbers[left] * len(names) + numbers[right], self.order[name], numbers[name])
            for name, left, right in cuts
            if left in numbers and right in numbers
        ]
        self.pairs, self.pair_order, self.pair_symbols = np.array(sorted(rows), dtype=np.int64).T.copy()

    def find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The row of each pair of symbols in the list of pairs, or -1."""
        wanted = left * len(self.symbol_ids) + right
        rows = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[rows] == wanted, rows, -1)

    def merge_together(self, parts: list[str]) -> dict[str, list[int]]:
        """Ids of short parts: in each round, every part merges the first pair of its agenda.

        Parts with a character that is no piece are left to ``merge``.
        """
        codes = np.frombuffer("".join(parts).encode("utf-32-le"), dtype=np.uint32)
        symbols = self.char_symbols[codes]
        owners = np.repeat(np.arange(len(parts)), np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)))
        odd = np.zeros(len(parts), dtype=bool)
        odd[owners[symbols < 0]] = True
        symbols, owners = symbols[~odd[owners]], owners[~odd[owners]]
        pairs = np.full(len(symbols), -1)
        joined = np.flatnonzero(owners[1:] == owners[:-1])
        pairs[joined] = self.find_pairs(symbols[joined], symbols[joined + 1])
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(owners, prepend=-1))
            agenda = np.where(pairs >= 0, self.pair_order[pairs], 1 << 30) << 32 | np.arange(len(pairs))
            first = np.minimum.reduceat(agenda, starts)
            open_ = first >> 32 < 1 << 30
            at = first[open_] & 0xFFFFFFFF
            symbols[at] = self.pair_symbols[pairs[at]]
            stays = np.repeat(open_, np.diff(starts, append=len(symbols)))
            done.append((owners[~stays], symbols[~stays]))
            stays[at + 1] = False
            places = np.cumsum(stays)[at] - 1
            symbols, owners, pairs = symbols[stays], owners[stays], pairs[stays]
            changed = np.concatenate([places, places[places > 0] - 1])
            pairs[changed] = -1
            changed = changed[changed + 1 < len(owners)]
            changed = changed[owners[changed] == owners[changed + 1]]
            pairs[changed] = self.find_pairs(symbols[changed], symbols[changed + 1])
        owners, symbols = (np.concatenate(column) for column in zip(*done)) if done else (owners, symbols)
        ids = self.symbol_ids[symbols[np.argsort(owners, kind="stable")]]
        odd[owners[self.symbol_ids[symbols] < 0]] = True
        ends = np.cumsum(np.bincount(owners, minlength=len(parts))).tolist()
        found, start = {}, 0
        for part, end, is_odd in zip(parts, ends, odd.tolist()):
            found[part] = self.merge(part) if is_odd else ids[start:end].tolist()
            start = end
        return found

    def merge(self, part: str) -> list[int]:
        """Ids of a part, by merging the best-scored adjacent pair until none is a piece."""
        symbols, order, size = list(part), self.order, len(part)
        after = list(range(1, size + 1))
        ahead = list(range(-1, size - 1))
        # An entry is the pair's place in the score order, times the length, plus its position.
        agenda = [
            order[pair] * size + left
            for left, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
            if pair in order
        ]
        heapq.heapify(agenda)
        while agenda:
            place, left = divmod(heapq.heappop(agenda), size)
            right = after[left]
            if right == size:
                continue
            pair = symbols[left] + symbols[right]
            if order.get(pair) != place:
                continue
            symbols[left], symbols[right] = pair, ""
            follower = after[left] = after[right]
            after[right] = size
            if follower < size:
                ahead[follower] = left
                found = order.get(pair + symbols[follower])
                if found is not None:
                    heapq.heappush(agenda, found * size + left)
            leader = ahead[left]
            if leader >= 0:
                found = order.get(symbols[leader] + pair)
                if found is not None:
                    heapq.heappush(agenda, found * size + leader)
        ids: list[int] = []
        for symbol in filter(None, symbols):
            known = self.ids.get(symbol)
            ids += [known] if known is not None else [self.byte_ids[b] for b in symbol.encode()]
        return ids

    def check(self, parts: dict[str, list[int]]) -> None:
        """Raises an error if the library encodes any of the parts differently.

        It gets many parts in one text, each on a line of its own, so that none touches another.
        """
        names = list(parts)
        for start in range(0, len(names), self.CHECKED_PARTS):
            own = names[start : start + self.CHECKED_PARTS]
            found = self.library.encode("\n" + "\n".join(own).replace(SPACE, " "), num_threads=1)
            expected = [i for part in own for i in (self.line_id, *parts[part])]
            if found[1:] != expected:
                raise ValueError(f"the library encodes some of {own!r} differently")

    def encode_batch(self, texts: list[str | None]) -> pa.ListArray:
        """Ids of whole texts, without begin or end ids. A null text has none."""
        split = [self.parts(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.cache) > self.CACHE_PARTS:
            self.cache, self.older = {}, self.cache
        missing = [part for part in set().union(*split) if part not in self.cache]
        self.cache.update((part, self.older[part]) for part in missing if part in self.older)
        missing = [part for part in missing if part not in self.older]
        new = self.merge_together([part for part in missing if len(part) <= self.SHORT_CHARS])
        new.update((part, self.merge(part)) for part in missing if len(part) > self.SHORT_CHARS)
        self.check(new)
        self.cache.update((part, array("i", ids).tobytes()) for part, ids in new.items())
        texts_ids = [b"".join(map(self.cache.__getitem__, parts)) for parts in split]
        for part in new:
            if len(part) > self.CACHE_CHARS:
                del self.cache[part]
        offsets = np.array([0, *accumulate(len(ids) // 4 for ids in texts_ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(texts_ids), dtype=np.int32))

    def decode_batch(self, ids: pa.ListArray) -> pa.Array:
        """Texts of lists of ids; the space that encoding puts in front is taken off again."""
        pieces = pa.ListArray.from_arrays(ids.offsets, self.surfaces.take(ids.values))
        joined = pc.binary_join(pieces, b"").cast(pa.string())
        return pc.replace_substring_regex(joined, "^ ", "")


@functools.lru_cache(maxsize=1)
def _tokenizer(model: bytes) -> MergeTokenizer:
    """The tokenizer of a Python worker; later tasks go on with its cache."""
    return MergeTokenizer(model)


def encode(docs: DataFrame, model: bytes, keep: list[str], with_decoded: bool = False) -> DataFrame:
    """The ``keep`` columns of every document and ``ids``; ``decoded`` too, if asked for."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*keep).alias("kept"), F.col("text").alias("text"))
    fields = [rows.schema["kept"], T.StructField("ids", T.ArrayType(T.IntegerType()))]
    if with_decoded:
        fields.append(T.StructField("decoded", T.StringType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in by_size(batches, "text"):
            ids = tokenizer.encode_batch(batch["text"].to_pylist())
            columns = [batch["kept"], ids, *([tokenizer.decode_batch(ids)] if with_decoded else [])]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])

    return rows.mapInArrow(run, T.StructType(fields))


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default that of the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def tokenize_round_trip(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Number of ids of all documents, and digests of their ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    encoded = encode(docs, read_model(model_path), ["doc_id"], with_decoded=True)
    return encoded.select(
        "kept.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenized_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """All documents as token ids, ready for training: ``doc_id``, ``lang``, ``source``, ``ids``."""
    return encode(docs, read_model(model_path), ["doc_id", "lang", "source"]).select("kept.*", "ids")
