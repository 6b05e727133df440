"""Byte-pair encoding that encodes passages shared by documents once, and decoding.

Texts are cut into chunks where a rolling hash of the last bytes says so, so
equal passages give equal chunks wherever they stand.  A task keeps the ids
of the chunks it has met, and those of their words where the tokenizer
encodes each word alone.  A cut may separate characters that the tokenizer
would join, so every cut is checked by encoding the words on both sides
together; chunks whose ids don't agree with that are joined and encoded anew.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ringwatch.llm.hashing import WHITE, blocks, gather, kept_in_worker, mix

#: Mean number of words from one cut to the next.
SPACING = 64
#: What a task remembers; beyond these numbers it starts anew.
CHUNKS, WORDS = 30_000, 1_000_000

_WINDOW = 8

#: A point or comma between a letter and white space.
FINAL_POINT = re.compile(rb"(?<=[a-z])([.,])(?=[ \t-\r]|$)")


def load(path: str) -> Tokenizer:
    """The tokenizer in a file, without the truncation and padding that the file may set."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def cuts(text: bytes, spacing: int = SPACING) -> list[int]:
    """Offsets of the white space at which a text is cut, each just before a word.

    A cut depends on the 8 bytes before it alone, so it moves with the text.
    """
    if len(text) <= _WINDOW:
        return []
    white = np.isin(np.frombuffer(text, np.uint8), list(WHITE))
    at = np.flatnonzero(white[:-1] & ~white[1:])
    at = at[at >= _WINDOW]
    windows = np.ndarray(len(text) - _WINDOW + 1, "<u8", text, strides=(1,))
    return at[mix(windows[at - _WINDOW]) % np.uint64(spacing) == 0].tolist()


def last_word(text: bytes) -> bytes:
    """The last word with the white space after it."""
    words = text.rsplit(None, 1)
    return text[text.rindex(words[-1]):] if words else text


class ChunkEncoder:
    """Encodes texts as the tokenizer encodes them whole."""

    def __init__(self, tokenizer: Tokenizer, spacing: int = SPACING) -> None:
        self.tokenizer, self.spacing = tokenizer, spacing
        self.chunks: dict[bytes, np.ndarray] = {}
        self._forget_words()
        a, b, joined = self._encode([b"One, 2", b"tWo's", b"One, 2 \n\ttWo's "])
        self.words_alone = a + b == joined  # white space only separates words
        # Words that differ in case or in a final point or comma then need not be encoded one by one.
        whole, low, parts = self._encode([b"Some wOrds, and\nMORE. ", b"some words, and more.", b"some words , and more ."])
        self.plain_words = self.words_alone and whole == low == parts
        self.added = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self.tokens = np.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], object)

    def _forget_words(self) -> None:
        self.words: dict[bytes, int] = {}
        self.starts = np.zeros(0, np.int64)  # of each word's ids in self.ids
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _encode(self, texts: list[bytes]) -> list[list[int]]:
        strings = [t.decode("utf-8", "replace") for t in texts]
        return [e.ids for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]

    def _word_ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        new = set(words).difference(self.words)
        if len(self.words) + len(new) > WORDS:
            self._forget_words()
            new = set(words)
        if new:
            codes = self._encode(list(new))
            self.words.update(zip(new, range(len(self.words), len(self.words) + len(new))))
            lengths = np.fromiter(map(len, codes), np.int64, len(codes))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(codes), np.int32)])
        at = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        return self.ids[gather(self.starts[at], self.lengths[at])], self.lengths[at]

    def _split(self, chunk: bytes) -> list[bytes]:
        """Words of a chunk, in fewer forms where the tokenizer doesn't tell them apart.

        Only ASCII words change: others may compose with a mark in one case
        and not in the other.
        """
        if not self.plain_words:
            return chunk.split()
        low = chunk.lower()
        if any(text in low for text in self.added):
            return chunk.split()
        if chunk.isascii():
            return FINAL_POINT.sub(rb" \1", low).split()
        words = []
        for plain, run in groupby(chunk.split(), bytes.isascii):
            words += FINAL_POINT.sub(rb" \1", b" ".join(run).lower()).split() if plain else run
        return words

    def _learn(self, chunks: list[bytes]) -> None:
        if not self.words_alone:
            self.chunks.update(zip(chunks, (np.array(ids, np.int32) for ids in self._encode(chunks))))
        elif chunks:
            words = [self._split(c) for c in chunks]
            ids, lengths = self._word_ids(list(chain.from_iterable(words)))
            total = np.concatenate([[0], np.cumsum(lengths)])
            ends = total[np.cumsum([len(w) for w in words])]
            self.chunks.update(zip(chunks, (part.copy() for part in np.split(ids, ends[:-1]))))

    def _wrong_joins(self, joins: set[tuple[bytes, bytes]]) -> set[tuple[bytes, bytes]]:
        """Words on both sides of a cut that give other ids together than apart."""
        pairs = list(joins)
        apart, lengths = self._word_ids([w.strip() if self.words_alone else w for pair in pairs for w in pair])
        ends = np.cumsum(lengths)[1::2].tolist()
        together = self._encode([a + b for a, b in pairs])
        return {pair for pair, ids, a, b in zip(pairs, together, [0, *ends], ends) if ids != apart[a:b].tolist()}

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if len(self.chunks) > CHUNKS:
            self.chunks = {}
        parts = []
        for text in texts:
            at = [0, *cuts(text, self.spacing), len(text)]
            parts.append([text[a:b] for a, b in zip(at, at[1:])])
        edges = [[(last_word(left), right[:1] + right.split(None, 1)[0])
                  for left, right in zip(chunks, chunks[1:])] for chunks in parts]
        while wrong := self._wrong_joins(set(chain.from_iterable(edges))):
            for i, (chunks, joins) in enumerate(zip(parts, edges)):
                if not wrong.isdisjoint(joins):
                    merged = chunks[:1]
                    for chunk, join in zip(chunks[1:], joins):
                        if join in wrong:
                            merged[-1] += chunk
                        else:
                            merged.append(chunk)
                    parts[i], edges[i] = merged, [j for j in joins if j not in wrong]
        self._learn(list({c for c in chain.from_iterable(parts) if c not in self.chunks}))
        return [np.concatenate([self.chunks[c] for c in chunks]) for chunks in parts]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """Texts that the tokenizer makes of ids it gave; without a decoder it puts spaces between the tokens."""
        if self.tokenizer.decoder is None:
            return [" ".join(self.tokens[x]) for x in ids]
        return decoded(self.tokenizer, ids)


def encode_texts(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                 spacing: int = SPACING, decode: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``key`` and ``ids``, the token ids of the whole text.

    No special tokens are added; those that a text spells out are encoded as
    the tokenizer does.  A null or empty text has no ids.  Other columns of
    ``docs`` are ignored, repeated rows come back as often as they came.
    With ``decode``, ``decoded`` is added as by ``decode_ids``, in the same
    pass.  Every worker reads ``tokenizer_path``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = kept_in_worker(f"encoder {tokenizer_path} {spacing}",
                                 lambda: ChunkEncoder(load(tokenizer_path), spacing))
        for batch in batches:
            for first, texts in blocks(batch["text"]):
                ids = encoder.encode(texts)
                out = pd.DataFrame({key: batch[key].iloc[first:first + len(texts)].to_numpy(), "ids": ids})
                yield out.assign(decoded=encoder.decode(ids)) if decode else out

    narrow = docs.select(F.col(key), F.col(text).alias("text"))
    return narrow.mapInPandas(run, f"`{key}` {narrow.schema[key].dataType.simpleString()}, ids array<int>"
                              + ", decoded string" * decode)


def decoded(tokenizer: Tokenizer, ids: list[np.ndarray | None]) -> list[str]:
    return tokenizer.decode_batch([[] if x is None else x.tolist() for x in ids], skip_special_tokens=False)


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The rows of ``encoded`` with ``decoded``, the text that the tokenizer makes of ``ids``.

    Special tokens are spelled out.  Null or no ids give an empty text.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load(tokenizer_path)
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.iloc[first:first + 200]
                yield part.assign(decoded=decoded(tokenizer, part["ids"].tolist()))

    schema = encoded.drop("decoded").schema.add("decoded", "string")
    return encoded.drop("decoded").mapInPandas(run, schema)
