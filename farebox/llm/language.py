"""Language identification by cross-parsing against sample text of each language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.memory import portions, releasing
from farebox.llm.samples import held_out, sample_documents
from farebox.llm.workspace import read_corpus_table
from farebox.workers import ship_package

UNKNOWN = "und"  # the code for an undetermined language
_LETTER = regex.compile(r"\p{L}")
_PAD, _UNSEEN = 0, 1  # symbols beside the bytes of letters and gaps
_NONE = 255  # no symbol: letters and gaps take fewer than 200 different bytes
_ENDS = 1 << 30  # marks a step that ends a phrase


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts exactly the substrings of ``symbols``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = links[state]
        if state >= 0:
            target = moves[state][symbol]
            if lengths[target] != lengths[state] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                lengths.append(lengths[state] + 1)
                links.append(links[target])
                links[target] = copy
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = links[state]
                target = copy
            links[new] = target
        last = new
    return moves


class LanguageModel:
    """One suffix automaton per language, laid out in arrays for parsing many texts at once.

    A text is parsed into the longest phrases that occur in a language's sample; the fewer phrases,
    the closer the language.  The number of phrases times the sample's log-length, per byte, estimates
    the cross entropy.  Texts are lower-cased, runs of other characters than letters become one gap, and
    the UTF-8 bytes are parsed, so that large scripts need no more symbols than small ones.  Parsing starts afresh every
    ``window`` bytes, so that all windows of all texts advance together.

    Four of five states have one way on, which takes three numbers; the others have a row with all symbols.
    """

    def __init__(self, samples: dict[str, list[str]], window: int = 512):
        self.window = window
        self.languages = sorted(samples)
        self._gaps: np.ndarray | None = None
        joined = {k: self.letters("\n".join(samples[k])) for k in self.languages}
        seen = sorted(set().union(*map(set, joined.values())))
        self.symbols = np.full(256, _UNSEEN, np.uint8)
        self.symbols[seen] = np.arange(len(seen)) + 2
        width = len(seen) + 2
        self.starts: list[int] = []
        self.bits: list[float] = []
        parts: list[tuple[np.ndarray, ...]] = []
        states = cells = 0
        for name in self.languages:
            moves = suffix_automaton(self.symbols[np.frombuffer(joined[name], np.uint8)].tolist())
            sizes = np.fromiter(map(len, moves), np.int64, len(moves))
            symbol = np.fromiter((s for m in moves for s in m), np.uint8, sizes.sum())
            target = np.fromiter((t for m in moves for t in m.values()), np.int32, sizes.sum()) + states
            state = np.repeat(np.arange(len(moves)), sizes)
            alone = sizes[state] == 1
            only, only_next = np.full(len(moves), _NONE, np.uint8), np.zeros(len(moves), np.int32)
            only[state[alone]], only_next[state[alone]] = symbol[alone], target[alone]
            # The first row begins a new phrase; it is what other rows hold where there is no way on.
            row = np.zeros(len(moves), np.int32)
            row[sizes > 1] = np.arange((sizes > 1).sum()) + 1
            begin = np.full(width, states | _ENDS, np.int32)
            begin[symbol[state == 0]] = target[state == 0] | _ENDS
            begin[_PAD] = states
            table = np.repeat(begin[None], row.max(initial=0) + 1, axis=0)
            table[row[state[~alone]], symbol[~alone]] = target[~alone]
            parts.append((only, only_next, row * width + cells, table.ravel()))
            self.starts.append(states)
            self.bits.append(float(np.log2(len(joined[name]) + 2)))
            states, cells = states + len(moves), cells + table.size
        if states >= _ENDS:
            raise ValueError("too many languages for samples of this length")
        self.only, self.only_next, self.row, self.table = map(np.concatenate, zip(*parts)) if parts else [np.zeros(0)] * 4

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_gaps": None}

    def letters(self, text: str) -> bytes:
        """The text's letters in lower case as UTF-8, with a space for every run of other characters."""
        if self._gaps is None:
            self._gaps = np.zeros(0x110000, bool)
            for first in range(0, 0x110000, 4096):
                block = "".join(map(chr, range(first, first + 4096)))
                self._gaps[[first + m.start() for m in regex.finditer(r"\P{L}", block)]] = True
        chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
        gap = self._gaps[chars]
        chars = np.where(gap, np.uint32(32), chars)[~(gap & np.concatenate([[False], gap[:-1]]))]
        return chars.astype("<u4").tobytes().decode("utf-32-le").encode()

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Number of phrases that each text (row) is parsed into under each language (column)."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        rows = -(-np.maximum(sizes, 1) // self.window)
        ends = np.cumsum(rows)
        grid = np.full(ends[-1] * self.window, _PAD, np.uint8)
        for at, text in zip(((ends - rows) * self.window).tolist(), texts):
            grid[at:at + len(text)] = self.symbols[np.frombuffer(text, np.uint8)]
        steps = np.ascontiguousarray(grid.reshape(-1, self.window).T)
        state = np.repeat(np.array(self.starts, np.int32)[:, None], ends[-1], axis=1)
        found = np.ones(state.shape, np.int32)  # the phrase that the window ends in
        for symbols in steps:
            state = np.where(self.only[state] == symbols, self.only_next[state], self.table[self.row[state] + symbols])
            found += state >> 30
            state &= _ENDS - 1
        return np.add.reduceat(found, ends - rows, axis=1).T

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Estimated bits per byte of each text (row) under each language (column)."""
        coded = [self.letters(t) for t in texts]
        return self.phrases(coded) * np.array(self.bits) / np.maximum(np.fromiter(map(len, coded), np.int64, len(coded)), 1)[:, None]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language of each text and how clearly it wins, from 0 to 1; ``und`` and 0 without letters."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bits = self.entropies(texts)
        best = bits.argmin(axis=1)
        # The winner's share if every further bit per byte makes a language 2**8 times less likely.
        score = 1 / np.exp2(8 * (bits.min(axis=1)[:, None] - bits)).sum(axis=1)
        spoken = np.array([_LETTER.search(t) is not None for t in texts])
        return [self.languages[b] if s else UNKNOWN for b, s in zip(best.tolist(), spoken)], np.where(spoken, score, 0.0)


def fit_language_model(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_docs: int = 20, long_text: int = 30_000
) -> LanguageModel:
    """Fit on at most ``sample_docs`` whole documents with letters of every language named in ``docs``.

    Of a text of more than ``long_text`` characters that many are taken, in thirty passages spread evenly over the whole of it, so that
    the driver's memory is bounded.
    """
    # The language is part of the key, so that rows sharing an id are not mixed up.
    rows = docs.select(F.xxhash64(id_col, lang_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("label"))
    spoken = rows.where(F.col("text").rlike(r"\p{L}"))
    step, size = F.length("text") / 30, long_text // 30
    passages = F.transform(F.sequence(F.lit(0), F.lit(29)), lambda i: F.substring("text", F.floor(i * step).cast("int") + 1, F.lit(size)))
    taken = F.when(F.length("text") > long_text, F.array_join(passages, "\n")).otherwise(F.col("text"))
    found = sample_documents(spoken.select("id", "label"), spoken.select("id", "text"), sample_docs, taken, per_label=True)
    return LanguageModel({str(k): v.tolist() for k, v in found.groupby("label")["features"]})


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", into: tuple[str, str] = ("lang_pred", "lang_score")
) -> DataFrame:
    """Add the predicted language and its score to every row of ``docs``, in the columns ``into``.

    Whole texts are parsed.  A NULL text, one without letters, and any text if the model knows no
    language get ``und`` with score 0.  Columns of those two names are replaced, all others are kept as they are.
    Of equally close languages the first in alphabetical order wins.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    @releasing
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [shared.value.predict(texts.to_pylist()) for texts in portions(batch)]
            languages = pa.array([x for names, _ in found for x in names], pa.string())
            yield pa.StructArray.from_arrays([languages, pa.array(np.concatenate([s for _, s in found] or [np.zeros(0)]))], ["lang", "score"])

    name, score = into
    # A filter on the prediction would otherwise run it a second time.
    once = predict.asNondeterministic()
    marked = docs.drop(*into).withColumn(name, once(F.col(text_col)))
    return marked.withColumn(score, F.col(name)["score"]).withColumn(name, F.col(name)["lang"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out())
    model = fit_language_model(docs.where("not held_out"))
    found = identify_language(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
