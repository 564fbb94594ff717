"""Token ids of recurring words, kept between texts."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordEncoder:
    """Encodes texts word by word, for tokenizers that never look past a word's end.

    A word takes in the white space before it.  ``encode`` turns a list of distinct words into all their
    ids in one array and each word's count; it may put the list in another order.  Words and ids are kept
    in flat arrays.  When more than ``limit`` words are known, those not met again since the last time are
    forgotten, so memory stays bounded.

    Most texts part their words by single ``space`` characters and are cut by Arrow.  Texts matching
    ``cramped``, where that would cut inside white space, are cut by the pattern ``words``.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        dtype: str,
        space: str,
        cramped: str,
        words: str,
        limit: int = 600_000,
    ):
        self._encode = encode
        self._dtype = np.dtype(dtype)
        self._space = space
        self._cramped = re.compile(cramped)
        self._words = re.compile(words)
        self._limit = limit
        self._known = pa.array([""], pa.large_string())
        self._ids = np.zeros(0, self._dtype)
        self._counts = np.zeros(1, np.int64)
        self._met_again = np.ones(1, bool)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Ids of each text."""
        cramped = [self._cramped.search(t) is not None for t in texts]
        plain = iter(self._cut_at_spaces([t for t, c in zip(texts, cramped) if not c]))
        other = iter(self._cut_by_pattern([t for t, c in zip(texts, cramped) if c]))
        return [next(other if c else plain) for c in cramped]

    def _cut_at_spaces(self, texts: list[str]) -> list[np.ndarray]:
        if not texts:
            return []
        cut = pc.split_pattern(pa.array(texts, pa.large_string()), self._space)
        pieces, ends = cut.flatten(), cut.offsets.to_numpy()
        coded = pieces.dictionary_encode()
        words = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), coded.dictionary, pa.scalar(self._space, pa.large_string()))
        codes = coded.indices.to_numpy().copy()
        # A text's first word has no space before it.
        codes[ends[:-1]] = len(words) + np.arange(len(texts))
        return self._look_up(pa.concat_arrays([words, pieces.take(pa.array(ends[:-1]))]), codes, ends)

    def _cut_by_pattern(self, texts: list[str]) -> list[np.ndarray]:
        if not texts:
            return []
        found = [self._words.findall(t) for t in texts]
        coded = pa.array([w for words in found for w in words], pa.large_string()).dictionary_encode()
        return self._look_up(coded.dictionary, coded.indices.to_numpy(), np.cumsum([0, *map(len, found)]))

    def _look_up(self, words: pa.Array, codes: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """Ids of texts whose words are ``words[codes[ends[i]:ends[i + 1]]]``."""
        places = self._places(words)[codes]
        times = self._counts[places]
        stops = np.cumsum(times)
        first = (np.cumsum(self._counts) - self._counts)[places] - stops + times
        stream = self._ids[np.repeat(first, times) + np.arange(times.sum())]
        return np.split(stream, np.concatenate([[0], stops])[ends[1:-1]])

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where each word stands among the known ones; those not known yet are encoded and added."""
        if len(self._known) > self._limit:
            self._forget()
        found = pc.index_in(words, value_set=self._known)
        places = found.fill_null(-1).to_numpy().astype(np.int64)
        new = places < 0
        self._met_again[places[~new]] = True
        if new.any():
            missing = words.filter(pa.array(new))
            before = len(self._known)
            self._add(missing.unique().to_pylist())
            places[new] = before + pc.index_in(missing, value_set=self._known[before:]).to_numpy()
        return places

    def _add(self, words: list[str]) -> None:
        known, ids, counts = [self._known], [self._ids], [self._counts]
        for at in range(0, len(words), 32_768):  # in portions, for the memory that encoding takes
            portion = words[at:at + 32_768]
            stream, times = self._encode(portion)
            known.append(pa.array(portion, pa.large_string()))
            ids.append(stream.astype(self._dtype))
            counts.append(times)
        self._known, self._ids, self._counts = pa.concat_arrays(known), np.concatenate(ids), np.concatenate(counts)
        self._met_again = np.concatenate([self._met_again, np.zeros(len(words), bool)])

    def _forget(self) -> None:
        keep = self._met_again
        keep[0] = True  # the empty word, which has no ids and which no tokenizer need encode
        self._ids = self._ids[np.repeat(keep, self._counts)]
        self._known, self._counts = self._known.filter(pa.array(keep)), self._counts[keep]
        self._met_again = np.zeros(len(self._counts), bool)


def in_pieces(texts: Iterable[str | None], size: int = 1 << 21) -> Iterator[list[str]]:
    """Cut a batch into lists of texts of about ``size`` characters; NULL becomes the empty text."""
    piece: list[str] = []
    length = 0
    for text in texts:
        piece.append(text or "")
        length += len(piece[-1])
        if length >= size:
            yield piece
            piece, length = [], 0
    if piece:
        yield piece
