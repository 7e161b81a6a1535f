"""BPE encoding and decoding of whole texts through a table of distinct words.

Each task splits its texts into the tokenizer's words, encodes every distinct
word once and joins the ids back by position. Decoding joins ids with the table
of the pieces they stand for. A word table shared by all tasks would need every
word occurrence in a shuffle, several times the size of the texts, so each
Python worker keeps its own.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.llm.arrays import gather, text_slices
from offerflow.llm.tables import read
from offerflow.llm.words import word_encoder

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


class PieceTable:
    """Byte strings by id, joined to many ids at once."""

    def __init__(self, pieces: list[bytes]):
        self.flat = np.frombuffer(b"".join(pieces), np.uint8)
        self.lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def join(self, ids: np.ndarray, rows: np.ndarray) -> list[memoryview]:
        """The joined pieces of each row; `rows` are the rows' offsets in `ids`."""
        lengths = self.lengths[ids]
        ends = np.append(0, np.cumsum(lengths))[rows].tolist()
        data = memoryview(gather(self.flat, self.starts[ids], lengths))
        return [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def encode(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text: the id column and `ids` (array of int).
    A null or empty text has no ids. Rows are neither dropped nor merged."""
    schema = docs.select(F.col(id_column), F.array().cast("array<int>").alias("ids")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                ids, rows = encoder.encode(data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], lists], [id_column, "ids"])

    return docs.select(id_column, text_column).mapInArrow(run, schema)


def decode(encoded: DataFrame, tokenizer: str, id_column: str = "doc_id") -> DataFrame:
    """The texts of token ids: the id column and `text`. Bytes that are not
    UTF-8, as in a cut character, become the replacement character. Null ids
    give an empty text."""
    schema = encoded.select(F.col(id_column), F.lit("").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(word_encoder(tokenizer).pieces())
        for batch in batches:
            lists = batch.column(1)
            rows = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))).astype(np.int64)
            texts = [bytes(x).decode(errors="replace") for x in table.join(lists.flatten().to_numpy(), rows)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [id_column, "text"])

    return encoded.select(id_column, "ids").mapInArrow(run, schema)


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document the number of ids, the SHA-256 of the ids as decimal text
    joined by commas, and the SHA-256 of the text decoded from them. Encoding
    and decoding run in one pass, as ids are larger than the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        pieces = encoder.pieces()
        texts, numbers = PieceTable(pieces), PieceTable([b",%d" % i for i in range(len(pieces))])
        sha = lambda x: hashlib.sha256(x).hexdigest()
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                ids, rows = encoder.encode(data, offsets)
                decoded = texts.join(ids, rows)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[row:end],
                    pa.array(np.diff(rows)),
                    pa.array([sha(x[1:]) for x in numbers.join(ids, rows)]),
                    pa.array([sha(x if valid(x) else bytes(x).decode(errors="replace").encode()) for x in decoded]),
                ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def valid(data: memoryview) -> bool:
    """Whether bytes are UTF-8."""
    try:
        str(data, "utf-8")
    except UnicodeDecodeError:
        return False
    return True


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    return encoding_digests(read(spark, data_dir, "documents"), tokenizer_path())
