"""SentencePiece BPE encoding by vectorised merge rounds, and decoding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.memory import portions, releasing
from farebox.llm.wordcache import WordEncoder
from farebox.llm.workspace import read_corpus_table, tokenizer_file
from farebox.workers import ship_package

SPACE = "▁"  # stands for a space inside pieces
_NONE = np.int64(1) << 40


class PieceEncoder:
    """Encodes texts with a SentencePiece BPE model exactly as the library does.

    BPE joins, again and again, the neighbouring symbols whose joint piece scores best, the leftmost
    first.  No piece runs past the end of a word (spaces, then other characters), so words are encoded
    apart, many at a time: all symbols lie in one flat array, every round finds each word's best
    pair, merges it and closes the gaps, until no word has a pair left.

    The model must have byte pieces, which spell characters outside the vocabulary, and neither
    unused nor user-defined pieces.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.vocab_size()
        self.size = size
        pieces = lib.id_to_piece(list(range(size)))
        plain = [i for i in range(size) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))]
        if any(lib.is_unused(i) for i in plain) or lib.piece_to_id("<0x00>") == lib.unk_id():
            raise ValueError("the model needs byte pieces and no unused ones")
        self.byte_ids = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        ids = {pieces[i]: i for i in plain}
        self.char_ids = {ord(p): i for p, i in ids.items() if len(p) == 1}
        self._chars = np.array(sorted(self.char_ids), np.int64)
        self._char_pieces = np.array([self.char_ids[c] for c in self._chars.tolist()], np.int64)

        def symbol(part: str) -> int | None:
            return ids.get(part, size + ord(part) if len(part) == 1 else None)

        joins: dict[int, int] = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    joins[left << 21 | right] = i
        self._keys = np.array(sorted(joins), np.int64)
        self._joined = np.array([joins[k] for k in self._keys.tolist()], np.int64)
        # Order of merging: equal scores share a place, so the leftmost of them goes first.
        scores = np.array([lib.get_score(i) for i in range(size)])
        places, self._place = np.unique(-scores, return_inverse=True)
        alone = np.bincount(self._place[plain], minlength=len(places)) == 1
        # All occurrences of a piece may be merged at once if nothing built on it would come before them.
        next_place = np.full(size + 0x110000, len(places))
        for side in (self._keys >> 21, self._keys & 0x1FFFFF):
            np.minimum.at(next_place, side, self._place[self._joined])
        self._at_once = np.zeros(len(places), bool)
        self._at_once[self._place[plain]] = (next_place[plain] > self._place[plain]) & alone[self._place[plain]]
        apart = not any(SPACE in p.lstrip(SPACE) for p in ids)
        words = f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s:.+)"
        self._encoder = WordEncoder(self.encode_words, "int32", SPACE, SPACE * 2 if apart else "", words)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge place of each pair of symbols and the piece it makes; ``_NONE`` if it makes none."""
        keys = left << 21 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        piece = self._joined[at]
        return np.where(self._keys[at] == keys, self._place[piece], _NONE), piece

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one word after the other, and their number per word; no word is empty."""
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        at = np.minimum(np.searchsorted(self._chars, chars), len(self._chars) - 1)
        symbols = np.where(self._chars[at] == chars, self._char_pieces[at], chars + self.size)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        last = np.r_[word[1:] != word[:-1], True]
        place, piece = np.full(len(symbols), _NONE), np.zeros(len(symbols), np.int64)
        inner = np.flatnonzero(~last)
        place[inner], piece[inner] = self._pairs(symbols[inner], symbols[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(word)])
            best = np.minimum.reduceat(place, starts)
            open_ = np.repeat(best < _NONE, lengths)
            if not open_.all():
                done.append((word[~open_], symbols[~open_]))
                word, symbols, place, piece = word[open_], symbols[open_], place[open_], piece[open_]
                keep = best < _NONE
                best, lengths = best[keep], lengths[keep]
                starts = np.cumsum(lengths) - lengths
                if not len(symbols):
                    break
            hit = place == np.repeat(best, lengths)
            # Of hits in a row every other one merges; pieces that cannot merge at once merge only the first.
            where = np.flatnonzero(hit)
            run = np.r_[True, np.diff(where) > 1]
            run_start = np.maximum.accumulate(np.where(run, np.arange(len(where)), 0))
            chosen = (np.arange(len(where)) - run_start) % 2 == 0
            first = np.r_[True, word[where[1:]] != word[where[:-1]]]
            where = where[np.where(self._at_once[place[where]], chosen, first)]
            symbols[where] = piece[where]
            keep = np.ones(len(symbols), bool)
            keep[where + 1] = False
            moved = np.cumsum(keep) - 1
            merged = moved[where]
            word, symbols, place, piece = word[keep], symbols[keep], place[keep], piece[keep]
            touched = np.zeros(len(symbols) + 1, bool)
            touched[merged] = touched[merged - 1] = True  # the last entry takes what lies before the first symbol
            changed = np.flatnonzero(touched[:-1])
            joined = np.zeros(len(changed), bool)
            inside = changed < len(word) - 1
            joined[inside] = word[changed[inside]] == word[changed[inside] + 1]
            place[changed[~joined]] = _NONE
            changed = changed[joined]
            place[changed], piece[changed] = self._pairs(symbols[changed], symbols[changed + 1])
        word = np.concatenate([w for w, _ in done])
        symbols = np.concatenate([s for _, s in done])
        order = np.argsort(word, kind="stable")
        word, symbols = self._spell(word[order], symbols[order])
        return symbols, np.bincount(word, minlength=len(words))

    def _spell(self, word: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters outside the vocabulary by the pieces of their UTF-8 bytes."""
        odd = np.flatnonzero(symbols >= self.size)
        if not len(odd):
            return word, symbols
        spelled = [chr(c).encode("utf-8", "replace") for c in (symbols[odd] - self.size).tolist()]
        times = np.ones(len(symbols), np.int64)
        times[odd] = [len(b) for b in spelled]
        ends = np.cumsum(times)
        symbols, word = np.repeat(symbols, times), np.repeat(word, times)
        for at, raw in zip((ends - times)[odd].tolist(), spelled):
            symbols[at:at + len(raw)] = self.byte_ids[list(raw)]
        return word, symbols

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, without begin or end marks."""
        return self._encoder.encode(self.library.normalize(texts)) if texts else []

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.library.decode([i.tolist() for i in ids], num_threads=1) if ids else []


def encode_and_decode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text and the text that they decode to.

    Returns ``id_col``, ``ids ARRAY<INT>`` and ``decoded``, one row per input row.  NULL and empty texts
    have no ids and decode to the empty text.  ``model_file`` is read once on the driver; executors get
    its bytes (a vocabulary, some hundred kilobytes).  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model.value)
        for batch in batches:
            at = 0
            for texts in portions(batch.column("text")):
                ids = encoder.encode(texts.to_pylist())
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(at, len(texts)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                        pa.array(encoder.decode(ids), pa.string()),
                    ],
                    ["id", "ids", "decoded"],
                )
                at += len(texts)

    columns = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = columns.schema["id"].dataType.simpleString()
    return columns.mapInArrow(run, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    docs = read_corpus_table(spark, data_dir, "documents")
    coded = encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
