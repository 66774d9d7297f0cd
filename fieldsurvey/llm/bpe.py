"""Byte pair encoding and decoding of whole corpora.

Texts are cut at white space, which no token crosses, and every distinct word
of a task is encoded once.  New words are merged together: their symbols lie
in one flat array, and each round looks up all neighbouring pairs by binary
search over the sorted pair keys and merges the pair of the lowest rank in
every word.  A batch thus needs as many rounds as its longest chain of merges,
not one step per word.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldsurvey.llm.text_hash import slices, text_block, word_places
from fieldsurvey.runtime import ship_library

#: Words whose ids a Python worker remembers between batches (some 20 MB).
REMEMBERED = 400_000
#: Rank of a pair that is never merged.
NEVER = np.iinfo(np.int64).max


class PairMerges:
    """The merges of a vocabulary, applied to many words at once."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        left, right, merged = (
            np.array([vocabulary[part] for part in parts], np.int64)
            for parts in zip(*((a, b, a + b) for a, b in merges))
        )
        self.size = max(vocabulary.values()) + 1
        keys = left * self.size + right
        self.rank = np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.rank], merged
        # A merge may be applied throughout a word unless its result takes part in an earlier one.
        used = np.full(self.size, NEVER)
        ranks = np.arange(len(merges))
        np.minimum.at(used, left, ranks)
        np.minimum.at(used, right, ranks)
        self.everywhere = used[merged] > ranks

    def _ranks(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The rank of every symbol's pair with the next symbol of its word."""
        keys = symbols[:-1] * self.size + symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[at] == keys) & (word[1:] == word[:-1])
        return np.append(np.where(known, self.rank[at], NEVER), NEVER)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no pair is left; ``word`` numbers each symbol's word in rising order."""
        done = []
        while len(symbols):
            ranks = self._ranks(symbols, word)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(word))))
            open_words = lowest < NEVER
            done.append((symbols[~open_words], word[~open_words]))
            symbols, word, ranks, lowest = (a[open_words] for a in (symbols, word, ranks, lowest))
            places = np.flatnonzero(ranks == lowest)
            if not len(places):
                break
            # Of overlapping pairs, as in three equal symbols, the left one is merged.
            number = np.arange(len(places))
            begins = np.append(True, places[1:] != places[:-1] + 1)
            turn = number - np.maximum.accumulate(np.where(begins, number, 0))
            leftmost = np.append(True, word[places[1:]] != word[places[:-1]])
            places = places[(turn % 2 == 0) & (leftmost | self.everywhere[ranks[places]])]
            symbols[places] = self.merged[ranks[places]]
            kept = np.ones(len(symbols), bool)
            kept[places + 1] = False
            symbols, word = symbols[kept], word[kept]
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]


class Encoder:
    """Token ids of texts by a vocabulary file of the ``tokenizers`` library.

    The file must describe byte pair encoding of words whose last symbol has an
    end mark, cut nowhere across white space and decoded without rules of its
    own.  Its normalisation and its way to cut words are taken from the library.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or model["continuing_subword_prefix"] or content["decoder"]:
            raise ValueError(f"{path}: not a byte pair vocabulary with word ends and plain decoding")
        library = Tokenizer.from_file(path)
        self.clean, self.cut = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.vocabulary, self.end = model["vocab"], model["end_of_word_suffix"]
        self.merges = PairMerges(self.vocabulary, [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]])
        self.added = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        letters = [letter for letter in self.vocabulary if len(letter) == 1]
        self.inner, self.final = np.full((2, 1 + max(map(ord, letters))), -1, np.int64)
        for letter in letters:
            self.inner[ord(letter)], self.final[ord(letter)] = self.vocabulary[letter], self.vocabulary[letter + self.end]
        self.names = {number: name for name, number in (self.vocabulary | self.added).items()}
        self._forget()

    def _forget(self) -> None:
        self.known, self.first, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _pieces(self, words: list[str]) -> tuple[list[str], list[int]]:
        """What the library cuts the words into, and the number of each piece's word."""
        pieces, owner = [], []
        ascii_words = [number for number, word in enumerate(words) if word.isascii() and not (self.marks and self.marks.search(word))]
        # These keep their lengths when cleaned, so one call cuts them all.
        text = " ".join([words[number] for number in ascii_words])
        ends = np.cumsum([len(words[number]) + 1 for number in ascii_words])
        cut = self.cut(self.clean(text)) if text else []
        pieces += [piece for piece, _ in cut]
        starts = np.fromiter((place[0] for _, place in cut), np.int64, len(cut))
        owner += np.array(ascii_words, np.int64)[np.searchsorted(ends, starts, side="right")].tolist() if cut else []
        for number in sorted(set(range(len(words))).difference(ascii_words)):
            for text in self.marks.split(words[number]) if self.marks else [words[number]]:
                own = [text] if text in self.added else [piece for piece, _ in self.cut(self.clean(text))]
                pieces += own
                owner += [number] * len(own)
        return pieces, owner

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and the number of each one's ids."""
        pieces, owner = self._pieces(words)
        special = np.array([self.added.get(piece, -1) for piece in pieces], np.int64)
        lengths = np.where(special < 0, np.fromiter(map(len, pieces), np.int64, len(pieces)), 1)
        text = "".join(["\0" if mark >= 0 else piece for piece, mark in zip(pieces, special.tolist())])
        last = np.cumsum(lengths) - 1
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        symbols = self.inner[letters]
        symbols[last] = np.where(special < 0, self.final[letters[last]], special)
        ids, piece = self.merges.merge(symbols, np.repeat(np.arange(len(pieces)), lengths))
        number = np.array(owner, np.int64)[piece]
        return ids[np.argsort(number, kind="stable")].astype(np.uint32), np.bincount(number, minlength=len(words))

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Remember the ids of new words; ``hashes`` rise."""
        ids, counts = self.encode_words(words)
        at = np.searchsorted(self.known, hashes)
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(counts) - counts)
        self.length = np.insert(self.length, at, counts)
        self.known = np.insert(self.known, at, hashes)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where those of each text begin."""
        data, at = text_block(texts)
        hashes, begins, ends = word_places(data, at)
        if not len(hashes):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        distinct, where, number = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > REMEMBERED:
            self._forget()
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            text = data.tobytes()
            self._learn(distinct[new], [text[begins[w]:ends[w]].decode() for w in where[new]])
        entry = np.searchsorted(self.known, distinct)[number]
        counts = self.length[entry]
        total = np.cumsum(counts)
        ids = self.ids[np.repeat(self.first[entry] - (total - counts), counts) + np.arange(total[-1])]
        return ids, np.append(0, total)[np.searchsorted(begins, at)]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts, special ones too, joined by spaces; end marks stay."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


_LOADED: dict[str, Encoder] = {}


def _encoder(path: str) -> Encoder:
    if path not in _LOADED:
        _LOADED[path] = Encoder(path)
    return _LOADED[path]


def default_vocabulary() -> str:
    """``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text: its token ids, 4 bytes each, lowest byte first.

    ``vocabulary`` is the path of a vocabulary file on every machine, by default
    :func:`default_vocabulary`.  No ids are added at the ends; the strings of
    special tokens in a text become these tokens.

    Null, empty and blank texts have no ids.  Null ids and repeated rows are
    encoded like others; other columns are ignored.
    """
    path = vocabulary or default_vocabulary()
    ship_library(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            ids, at = _encoder(path).encode(part.column("text"))
            places = pa.py_buffer((at * 4).astype(np.int32).tobytes())
            packed = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, places, pa.py_buffer(ids.astype("<u4").tobytes())])
            yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": packed})

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and the decoded ``text`` of what :func:`encode_documents` returns.

    Null ``ids`` give an empty text; an id that the vocabulary lacks is an error.
    """
    path = vocabulary or default_vocabulary()
    ship_library(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "ids"):
            texts = [_encoder(path).decode(np.frombuffer(ids.as_buffer(), "<u4")) if ids.is_valid else "" for ids in part.column("ids")]
            yield part.append_column("text", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")
