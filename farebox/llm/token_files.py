"""Token ids packed into Arrow files of equal-length sequences."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm.wordcache import WordEncoder, in_pieces
from farebox.llm.workspace import Workspace, read_corpus_table, tokenizer_file
from farebox.workers import ship_package

MAGIC = "ARROW1"  # the last bytes of every Arrow file


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer, remembering the ids of recurring words.

    The tokenizer cuts a text before every run of white space that follows another character and
    merges only inside the cuts, so the stretches between them can be encoded one by one.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = "uint16" if self._tokenizer.get_vocab_size() <= 1 << 16 else "uint32"
        # Tokens spell each byte with one character, but for those added to the vocabulary.
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        added = self._tokenizer.get_added_tokens_decoder()
        for token, i in vocabulary.items():
            self._lengths[i] = len(token.encode()) if i in added else len(token)
        # White space as Unicode defines it; Python's \s also takes in the separators 1C to 1F.
        white, other = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
        self.encode = WordEncoder(self._encode, self.dtype, " ", r"\s ", f"{white}*{other}+|{white}+").encode

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Stretches stay apart when they follow each other, so many are encoded as one text; the
        # tokens' lengths tell which token ends a stretch.  Those that do not begin with white space
        # and end with another character stand alone.
        alone = [not w[0].isspace() or w[-1].isspace() for w in words]
        joined = len(words) - sum(alone)
        words[:] = [w for w, a in zip(words, alone) if not a] + [w for w, a in zip(words, alone) if a]
        texts = ["".join(words[at:min(at + 64, joined)]) for at in range(0, joined, 64)] + words[joined:]
        ids = [np.array(e.ids, self.dtype) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        stream = np.concatenate(ids)
        ends = np.cumsum([len(w.encode("utf-8", "replace")) for w in words])
        last = np.searchsorted(np.cumsum(self._lengths[stream]), ends) + 1
        return stream, np.diff(last, prepend=0)


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker, so that words met by one task are known to the next."""
    return TextEncoder(tokenizer_json)


def pack(doc_ids: list, tokens: list[np.ndarray], length: int, dtype: str) -> bytes:
    """An Arrow file with the documents' tokens in sequences of ``length``.

    Columns: ``tokens`` and ``mask`` (fixed-size lists; the mask is false on the padding after the last
    token), and for the documents that begin in the sequence ``doc_ids`` and ``doc_starts``, their
    places in the file's token stream.  The final magic is left to the writer.
    """
    counts = np.fromiter(map(len, tokens), np.int64, len(tokens))
    starts = np.cumsum(counts) - counts
    total = int(counts.sum())
    rows = -(-total // length)
    stream = np.zeros(rows * length, dtype)
    stream[:total] = np.concatenate(tokens)
    mask = np.ones(rows * length, bool)
    mask[total:] = False
    first = np.searchsorted(starts, np.arange(rows + 1) * length).astype(np.int32)
    table = pa.table(
        {
            "tokens": pa.FixedSizeListArray.from_arrays(pa.array(stream), length),
            "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
            "doc_ids": pa.ListArray.from_arrays(pa.array(first), pa.array(doc_ids, pa.int64())),
            "doc_starts": pa.ListArray.from_arrays(pa.array(first), pa.array(starts)),
        }
    )
    out = pa.BufferOutputStream()
    with pa.ipc.new_file(out, table.schema) as writer:
        writer.write_table(table)
    raw = out.getvalue().to_pybytes()
    return raw[: -len(MAGIC)]


def unpack(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their starts and the unmasked token stream of an Arrow file, without copying the tokens."""
    reader = pa.ipc.open_file(pa.BufferReader(raw))
    batch = reader.get_batch(0)
    stream = batch.column("tokens").flatten().to_numpy()
    total = batch.column("mask").flatten().true_count
    ids = batch.column("doc_ids").flatten().to_numpy(zero_copy_only=False)
    return ids, batch.column("doc_starts").flatten().to_numpy(), stream[:total]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    length: int = 2048,
    file_tokens: int = 1 << 22,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenise documents in ascending id order and write them to ``path`` as Arrow files.

    Each file is an ordinary Arrow file with one record batch, so a memory-mapped reader gets any sequence
    without copying.  Files taken by name hold the documents in order.  A file closes after the document
    that fills ``file_tokens``; its last sequence is padded.  Every document ends with ``end_id``; NULL and
    empty texts consist of it alone.  Rows with a NULL id come first and keep it.  Repeated rows stay.
    An empty table gives no data files.

    Spark's text writer stores the files, on any file system it knows and safely under retries: a row is
    one file, and the line separator is the magic that ends it.
    """
    ship_package(docs.sparkSession)
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer.value)
        ids: list = []
        tokens: list[np.ndarray] = []
        held = 0
        end = np.array([end_id], encoder.dtype)
        for batch in batches:
            names = iter(batch.column("id").to_pylist())
            # Texts become Python strings piece by piece, not a whole batch at once.
            for texts in in_pieces(text.as_py() for text in batch.column("text")):
                for found in encoder.encode(texts):
                    ids.append(next(names))
                    tokens.append(np.concatenate([found, end]))
                    held += len(tokens[-1])
                    if held >= file_tokens:
                        yield pa.record_batch({"file": [pack(ids, tokens, length, encoder.dtype)]})
                        ids, tokens, held = [], [], 0
                pa.default_memory_pool().release_unused()
        if ids:
            yield pa.record_batch({"file": [pack(ids, tokens, length, encoder.dtype)]})

    columns = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    in_order = columns.repartitionByRange("id").sortWithinPartitions("id")
    files = in_order.mapInArrow(run, "file binary").select(F.col("file").cast("string").alias("value"))
    files.write.option("lineSep", MAGIC).option("maxRecordsPerFile", 1).text(path)


def index_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: where each document's tokens lie and their checksum.

    Returns ``doc_id``, ``start`` (tokens of all documents before this one, over all files), ``n_tokens``
    and ``ids_crc32`` (over the ids as little-endian 32-bit integers), plus ``file`` and ``file_start``, the
    document's place in its own file.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, raw in zip(batch["path"], batch["content"]):
                ids, starts, stream = unpack(raw)
                ends = [*starts.tolist()[1:], len(stream)]
                sums = [zlib.crc32(stream[a:b].astype("<u4")) for a, b in zip(starts.tolist(), ends)]
                yield pd.DataFrame(
                    {"file": file, "doc_id": pd.array(ids, "Int64"), "file_start": starts, "n_tokens": np.subtract(ends, starts), "ids_crc32": sums}
                )

    stored = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    index = stored.mapInPandas(run, "file string, doc_id long, file_start long, n_tokens long, ids_crc32 long")
    # One row per file: a few megabytes of tokens each.
    part, number = (F.regexp_extract("file", r"part-(\d+)-.*-c(\d+)", i).cast("int") for i in (1, 2))
    before = Window.orderBy(part, number).rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    offsets = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    return index.join(offsets, "file").select(
        "doc_id", (F.col("offset") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32", "file", "file_start"
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files with end mark 0 and list them as read back from the files."""
    work = Workspace(spark, "token-files")
    path = work.path("files")
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        write_token_files(read_corpus_table(spark, data_dir, "documents"), path, f.read(), end_id=0)
    return work.store(index_token_files(spark, path), "index")
