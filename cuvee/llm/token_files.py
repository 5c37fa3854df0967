"""Token-id files: texts encoded by a tokenizer, ids ranked by frequency, coded in bytes.

Ids are replaced by their frequency rank, so common tokens take one byte. A rank takes 1 to 4
bytes; two bits per rank in separate control bytes say how many. Decoding looks the lengths of
four ranks up by control byte and spreads the data bytes with numpy, without a loop over ids.

A folder holds ``documents`` (Parquet: doc_id, n_tokens, control, data; files and rows in
ascending doc_id order) and ``vocabulary`` (the id of each rank), so it can be read anywhere.

Defined results for odd input: null and empty texts hold the end id only; repeated rows and
documents with a null ``doc_id`` are kept, the latter first; an empty table gives empty files.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cuvee.llm.bounded import long_texts, written
from cuvee.operators.keys import running_total
from cuvee.session import materialize, scratch_folder

END_ID = 2
# Encoded pieces that a worker remembers, and the longest piece worth remembering.
REMEMBERED, LONGEST = 800_000, 40
# Texts encoded before their ids are handed on.
ROWS = 200
FIELDS = ["doc_id", "ids", "counts"]
SHIFTS = np.arange(4, dtype=np.uint8)
LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> (2 * SHIFTS) & 3) + 1


# A run of Latin letters that ends where such a tokenizer cuts in any case.
WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ɏ]+(?=[\x00-@\[-`{-\x7f]|\Z)")


# Byte-level models see printable bytes as themselves and the others as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
SYMBOLS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class _Pieces(dict):
    """Ids of text pieces that follow ``lead``, encoded when first met. A piece that begins with a
    word is that word and the rest, so punctuation makes no new words."""

    def __init__(self, tokenizer: Tokenizer, lead: str, rest: _Pieces | None = None) -> None:
        super().__init__()
        self.tokenizer, self.model, self.lead = tokenizer, tokenizer.model, lead
        self.rest = rest if rest is not None else self

    def __missing__(self, piece: str) -> bytes:
        if self.lead and (not piece or piece[0].isspace()):
            raise KeyError(piece)  # white space in a row is not cut
        word = WORD.match(piece)
        if word and word.end() < len(piece):
            ids = self[word[0]] + self.rest[piece[word.end():]]
            if len(self) < REMEMBERED // 2 and len(piece) <= LONGEST:  # the most common ones come early
                self[piece] = ids
            return ids
        if word:  # one unit for the model, which is faster than the way through the whole tokenizer
            tokens = self.model.tokenize((self.lead + piece).encode().decode("latin-1").translate(SYMBOLS))
            ids = np.array([t.id for t in tokens], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(self.lead + piece, add_special_tokens=False).ids, "<u4").tobytes()
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


class Encoder:
    """Encodes whole texts with a byte-level BPE tokenizer, remembering repeated pieces.

    Such a tokenizer cuts a text before every space that a visible character follows and never
    merges across a cut, so the pieces between spaces can be encoded one by one. Texts where
    more white space follows a space, or that contain an added token, are encoded as a whole.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.first = _Pieces(self.tokenizer, "")
        self.later = _Pieces(self.tokenizer, " ", self.first)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __call__(self, text: str) -> np.ndarray:
        """The ids as little-endian unsigned 32-bit integers, without an end id."""
        if not any(token in text for token in self.added):
            first, *later = text.split(" ")
            try:
                return np.frombuffer(self.first[first] + b"".join(map(self.later.__getitem__, later)), "<u4")
            except KeyError:
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


@functools.cache
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of the ranks."""
    ranks = ranks.astype("<u4")
    more = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros((-(-len(ranks) // 4), 4), np.uint8)
    codes.ravel()[:len(ranks)] = more
    data = ranks.view(np.uint8).reshape(-1, 4)[SHIFTS <= more[:, None]]
    return np.bitwise_or.reduce(codes << (2 * SHIFTS), axis=1).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    ranks = np.zeros((n, 4), np.uint8)
    ranks[SHIFTS < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return ranks.view("<u4").ravel()


def encoded_texts(docs: DataFrame, definition: str) -> tuple[DataFrame, str]:
    """``doc_id`` and ``ids`` of every document with the end id, in a working table of its own, and
    how numpy calls the ids' type. Each task adds a last row with the ``counts`` of all ids that it wrote, so nothing reads the ids
    again to count them."""
    width = "<u2" if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, counts, kind = _encoder(definition), np.zeros(0, np.int64), None
        for batch in batches:
            kind = batch.column(0).type
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                ids = [np.append(encoder(text.as_py() or ""), END_ID) for text in rows.column(1)]
                n = np.bincount(np.concatenate(ids), minlength=len(counts))
                n[:len(counts)] += counts
                counts = n
                packed = pa.array([x.astype(width).tobytes() for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column(0), packed, pa.nulls(len(ids), pa.binary())], FIELDS)
        if kind is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, kind), pa.nulls(1, pa.binary()), pa.array([counts.astype("<i8").tobytes()])], FIELDS)

    schema = docs.select("doc_id").schema.add("ids", "binary").add("counts", "binary")
    return written(docs.select("doc_id", "text").mapInArrow(encode, schema), "token-ids"), width


def count_ids(encoded: DataFrame) -> DataFrame:
    """How often each id occurs: the sum of one array per task, each as long as the vocabulary."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in batch.column(0):
                n = np.frombuffer(counts.as_buffer(), "<i8")
                ids = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(n[ids])], ["id", "n"])

    return (encoded.where("counts is not null").select("counts").mapInArrow(add, "id bigint, n bigint")
            .groupBy("id").agg(F.sum("n").alias("n")))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str) -> None:
    """Encode every whole text, append the end id and write the ids into ``folder``."""
    spark = docs.sparkSession
    long_texts(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        encoded, width = encoded_texts(docs, f.read())

    # One row per id of the tokenizer, however large the corpus.
    by_rank = np.array([r["id"] for r in count_ids(encoded).orderBy(F.desc("n"), "id").collect()], np.uint32)
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))
    spark.createDataFrame([(i, int(x)) for i, x in enumerate(by_rank)], "rank int, id int") \
        .coalesce(1).write.parquet(f"{folder}/vocabulary")

    @F.arrow_udf("struct<n_tokens:bigint, control:binary, data:binary>")
    def code(column: pa.Array) -> pa.Array:
        ids = [np.frombuffer(x.as_buffer(), width) for x in column]
        packed = [pack(ranks[x]) for x in ids]
        return pa.StructArray.from_arrays(
            [pa.array([len(x) for x in ids], pa.int64()), *(pa.array([p[i] for p in packed], pa.binary()) for i in (0, 1))],
            ["n_tokens", "control", "data"])

    (encoded.where("counts is null").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .select("doc_id", code(F.col("ids")).alias("coded")).select("doc_id", "coded.*")
     .write.option("compression", "zstd").parquet(f"{folder}/documents"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers) of every
    document in the files."""
    long_texts(spark)
    by_rank = np.array([r["id"] for r in spark.read.parquet(f"{folder}/vocabulary").orderBy("rank").collect()], "<u4")

    @F.arrow_udf("binary")
    def decode(control: pa.Array, data: pa.Array, n: pa.Array) -> pa.Array:
        return pa.array([by_rank[unpack(c.as_buffer(), d.as_buffer(), k)].tobytes()
                         for c, d, k in zip(control, data, n.to_pylist())], pa.binary())

    return (spark.read.parquet(f"{folder}/documents")
            .select("doc_id", "n_tokens", decode("control", "data", "n_tokens").alias("ids")))


def token_report(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of ``docs``, read them back and report each document's place,
    length and checksum. The tokenizer defaults to the byte-level one in TOKENIZER_DIR."""
    folder = scratch_folder(spark, "token-files")
    write_token_files(docs, folder, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    read = materialize(read_token_files(spark, folder).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))
    return (running_total(read, ["doc_id", "ids_crc32"], "n_tokens", "start")
            .select("doc_id", "start", "n_tokens", "ids_crc32"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token files of all documents."""
    return token_report(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
