"""Token ids on disk: one small zstandard frame per document.

Documents are short, so a dictionary trained on the serialized ids of some of them
is shared by all frames. A file holds the documents of one range of doc_id:

    magic, SHA-256 of the dictionary, bytes per id | frames | index | index offset

The index has doc_id, number of ids and end offset of every frame, so one document
is read without its neighbours.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immunolake.llm.staging import stage
from immunolake.llm.token_ids import TokenIds, tokenizer_path
from immunolake.session import scratch_path
from immunolake.sources.files import committed_file, filesystem
from immunolake.sources.tables import table_path

MAGIC = b"TOKENS01"
END_ID = 2
SAMPLE_DOCUMENTS = 1000  # most documents that train the dictionary
DICTIONARY_BYTES = 64 * 1024
BLOCK_BYTES = 8 * 1024 * 1024  # read at once where all documents of a file are wanted
INDEX = np.dtype([("doc_id", "<i8"), ("has_id", "<u4"), ("n_tokens", "<u4"), ("end", "<u8")])
HEADER_BYTES = len(MAGIC) + 32 + 1


def train_dictionary(docs: DataFrame, tokenizer_file: str) -> bytes:
    """A dictionary from at most ``SAMPLE_DOCUMENTS`` documents; empty for an empty table."""
    import zstandard

    rows = docs.count()
    share = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1_000_000)) * rows
    texts = [r.text or "" for r in docs.where(share <= SAMPLE_DOCUMENTS * 1_000_000)
             .select("text").limit(SAMPLE_DOCUMENTS).toLocalIterator()]
    encoder = TokenIds.load(tokenizer_file)
    samples = [serialize(ids, encoder.wide) for ids in encoder.encode(texts)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few or too short samples: they serve as they are
        return b"".join(samples)[-DICTIONARY_BYTES:]


def serialize(ids: bytes, wide: bool) -> bytes:
    """Little-endian ids in four bytes each, or two where the vocabulary allows."""
    return ids if wide else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def _write(folder: str, dictionary: bytes, tokenizer_file: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard
        from pyspark import TaskContext

        part, encoder = TaskContext.get().partitionId(), TokenIds.load(tokenizer_file)
        press = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        name, index, at, end = f"part-{part:06d}.tokens", [], HEADER_BYTES, END_ID.to_bytes(4, "little")
        with committed_file(folder, name) as out:
            out.write(MAGIC + hashlib.sha256(dictionary).digest() + bytes([4 if encoder.wide else 2]))
            for batch in batches:
                for doc_id, ids in zip(batch["doc_id"].astype("Int64"),
                                       encoder.encode([t or "" for t in batch["text"]])):
                    ids += end
                    at += out.write(press.compress(serialize(ids, encoder.wide)))
                    index.append((0, 0, len(ids) // 4, at) if doc_id is pd.NA else (doc_id, 1, len(ids) // 4, at))
            table = np.array(index, INDEX)
            out.write(table.tobytes() + at.to_bytes(8, "little"))
        yield pd.DataFrame([(part, name, len(index), int(table["n_tokens"].sum()))],
                           columns=["part", "file", "documents", "tokens"])

    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str) -> DataFrame:
    """Write the ids of all documents, by ascending doc_id, to files in ``folder``.

    Null texts count as empty; rows without doc_id come first, and rows with the
    same one follow each other. Returns the manifest (part, file, documents,
    tokens), which names the files that count."""
    dictionary = train_dictionary(docs, tokenizer_file)
    with committed_file(folder, "dictionary") as out:
        out.write(dictionary)
    order = ["doc_id", F.xxhash64("text")]
    return stage(docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
                 .mapInPandas(_write(folder, dictionary, tokenizer_file),
                              "part int, file string, documents long, tokens long"), "token-manifest")


def read_file(folder: str, name: str, only: int | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(doc_id, bytes per id, ids) of a file's documents, or of one by position."""
    import zstandard

    store, path = filesystem(folder)
    with store.open_input_stream(f"{path}/dictionary") as source:
        dictionary = source.read()
    with store.open_input_file(f"{path}/{name}") as source:
        size = source.size()
        header, start = source.read_at(HEADER_BYTES, 0), int.from_bytes(source.read_at(8, size - 8), "little")
        if header[:-1] != MAGIC + hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} was not written with this dictionary")
        index = np.frombuffer(source.read_at(size - 8 - start, start), INDEX)
        unpress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        ends = [HEADER_BYTES, *index["end"].tolist()]
        block, first, last = memoryview(b""), 0, 0
        for i in range(len(index)) if only is None else [only]:
            if ends[i + 1] > last:
                first, last = ends[i], ends[i + 1] if only is not None else max(ends[i + 1], min(ends[i] + BLOCK_BYTES, start))
                block = memoryview(source.read_at(last - first, first))
            ids = unpress.decompress(block[ends[i] - first:ends[i + 1] - first])
            yield (int(index["doc_id"][i]) if index["has_id"][i] else None), header[-1], ids


def _read(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, start in zip(batch["file"], batch["first_token"]):
                rows = []
                for doc_id, width, ids in read_file(folder, file):
                    wide = np.frombuffer(ids, f"<u{width}").astype("<u4")
                    rows.append((doc_id, start, len(wide), zlib.crc32(wide.tobytes())))
                    start += len(wide)
                out = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    return run


def read_tokens(manifest: DataFrame, folder: str) -> DataFrame:
    """Place, number and checksum of the ids of every document, from the files."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    placed = manifest.select("part", "file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first_token"))
    return (placed.repartition(max(manifest.count(), 1), "part")
            .mapInPandas(_read(folder), "doc_id long, start long, n_tokens long, ids_crc32 long"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ``documents`` table as token files and read them back."""
    folder = scratch_path(spark, "token-files")
    return read_tokens(write_tokens(spark.read.parquet(table_path(tables_dir, "documents")), folder,
                                    tokenizer_path()), folder)
