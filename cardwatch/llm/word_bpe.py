"""Byte-pair encoding with word ends, from a tokenizer's JSON file, and decoding.

A word's symbols form a doubly linked list; a priority queue holds the ranks of
the merges that adjacent symbols allow. The best merge joins two neighbours and
queues the pairs it creates. Queued pairs whose symbols have changed since are
stale and are skipped. Decoding joins the vocabulary's strings.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm.blocks import text_blocks
from cardwatch.llm.tables import corpus, with_fields

# How many distinct words a worker remembers before it starts afresh.
REMEMBERED = 400_000
# Separators that Python's split() takes for white space and Unicode does not.
_CONTROLS = re.compile("[\x1c-\x1f]")


def byte_signs() -> list[str]:
    """The printable sign that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the rest take the code
    points from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class _Remembered(dict):
    """Words and their ids; a new word is encoded when first asked for."""

    def __init__(self, encode_word: Callable[[str], bytes]):
        super().__init__()
        self.encode_word = encode_word

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.encode_word(word)
        return ids


class WordBpe:
    """A word-end BPE vocabulary: lower-cased words, white space dropped."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (self.ids | self.special).items()}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.signs = byte_signs()
        self.words = _Remembered(self.encode_word)
        self.merged: dict[str, list[int]] = {}

    def merge(self, piece: str) -> list[int]:
        """Token ids of one piece of a word."""
        symbols: list[str | None] = [self.signs[b] for b in piece.encode()]
        symbols[-1] += self.end
        size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        ranks = self.ranks
        queue = [(rank, i, symbols[i], symbols[i + 1]) for i in range(size - 1)
                 if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= size or symbols[j] != right:
                continue
            joined = left + right
            symbols[i], symbols[j] = joined, None
            after[i] = following = after[j]
            if following < size:
                before[following] = i
                if (rank := ranks.get((joined, symbols[following]))) is not None:
                    heapq.heappush(queue, (rank, i, joined, symbols[following]))
            if (k := before[i]) >= 0 and (rank := ranks.get((symbols[k], joined))) is not None:
                heapq.heappush(queue, (rank, k, symbols[k], joined))
        return [self.ids[s] for s in symbols if s is not None]

    def encode_word(self, word: str) -> bytes:
        """Ids, as little-endian 32-bit integers, of text without white space."""
        # Lower-casing goes sign by sign: a sigma at a word's end is no exception.
        plain = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        ids = array("I")
        for piece in self.pieces.findall(plain):
            if piece not in self.merged:
                if len(self.merged) >= REMEMBERED:
                    self.merged.clear()
                self.merged[piece] = self.merge(piece)
            ids.extend(self.merged[piece])
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian 32-bit integers."""
        if "<|" in text:
            parts = self.special_pattern.split(text)
            if len(parts) > 1:
                return b"".join(array("I", [self.special[p]]).tobytes() if p in self.special else self.encode(p)
                                for p in parts)
        words = regex.split(r"\p{White_Space}+", text) if _CONTROLS.search(text) else text.split()
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        return b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: Iterable[int]) -> str:
        """The vocabulary's strings of these ids, special tokens included."""
        return " ".join(map(self.strings.__getitem__, ids))


_loaded: dict[int, WordBpe] = {}


def _tokenizer(tokenizer_json: str) -> WordBpe:
    """One tokenizer per Python worker, with the words it remembers."""
    key = hash(tokenizer_json)
    if key not in _loaded:
        _loaded[key] = WordBpe(tokenizer_json)
    return _loaded[key]


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text. Tasks get it from the driver, not from disk."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids`` for the whole ``text``; a null text counts as empty.

    A column of that name is replaced, all others stay.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    kept = docs.drop("token_ids")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec.value)
        for part, _, _ in text_blocks(batches):
            ids = [tokenizer.encode(t or "") for t in part.column("text").to_pylist()]
            offsets = [0]
            for x in ids:
                offsets.append(offsets[-1] + len(x) // 4)
            values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(ids))])
            tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([*part.columns, tokens], [*part.schema.names, "token_ids"])

    return kept.mapInArrow(run, with_fields(kept, "token_ids array<int>"))


def decode(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``; null ids give an empty text."""
    spec = tokens.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    kept = tokens.drop("decoded")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec.value)
        for batch in batches:
            texts = pa.array([tokenizer.decode(ids or ()) for ids in batch.column("token_ids").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return kept.mapInArrow(run, with_fields(kept, "decoded string"))


def round_trips(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode each text in one pass and return digests of both.

    Gives doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit
    integers) and decoded_sha256. Use it to compare two tokenizers, or two
    versions of one, without storing either's output.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    schema = with_fields(docs.select("doc_id"), "n_tokens long, ids_sha256 string, decoded_sha256 string")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec.value)
        for part, _, _ in text_blocks(batches):
            sizes, ids_digests, text_digests = [], [], []
            for text in part.column("text").to_pylist():
                ids = tokenizer.encode(text or "")
                sizes.append(len(ids) // 4)
                ids_digests.append(hashlib.sha256(ids).hexdigest())
                decoded = tokenizer.decode(memoryview(ids).cast("I"))
                text_digests.append(hashlib.sha256(decoded.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids_digests, pa.string()),
                 pa.array(text_digests, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_tokens(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return round_trips(corpus(spark, folder), tokenizer_path or default_tokenizer())


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
