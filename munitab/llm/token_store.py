"""Token-id files made of compressed byte or bit planes, with an index of chunks.

File layout: the chunks one after another, then the index as JSON, then the
index's length as 8 little-endian bytes.  A chunk holds up to ``CHUNK`` ids
(uint32), transposed so that all lowest bytes (or bits) stand together, then all
next ones and so on; each plane is compressed on its own with zstandard.  The
index lists, per chunk, its number of ids and the compressed length of each
plane; the last two chunks hold document ids (as two halves) and token counts.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from munitab.llm.batches import text_slices
from munitab.llm.tokens import ENCODED_CHARS, ID_BYTES, WordEncoder, tokenizer_file
from munitab.session import fresh_path

CHUNK = 1 << 17
_TAIL = 8


def split_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The planes of uint32 ids: 4 byte planes, or 32 bit planes of packed bits."""
    columns = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, ID_BYTES)
    if bits:
        planes = np.packbits(np.unpackbits(columns, axis=1, bitorder="little").T, axis=1)
    else:
        planes = columns.T
    return [np.ascontiguousarray(p).tobytes() for p in planes]


def join_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids that ``split_planes`` took apart."""
    table = np.array([np.frombuffer(p, np.uint8) for p in planes])
    if len(planes) > ID_BYTES:
        bits = np.unpackbits(table, axis=1, count=n)
        table = np.packbits(bits.T, axis=1, bitorder="little").T
    return np.ascontiguousarray(table.T).view("<u4").reshape(-1)


class _Writer:
    def __init__(self, sink, bits: bool):
        import zstandard

        self.sink, self.bits, self.chunks = sink, bits, []
        self.compress = zstandard.ZstdCompressor(level=3).compress

    def add(self, ids: np.ndarray) -> None:
        for at in range(0, len(ids), CHUNK):
            block = ids[at:at + CHUNK]
            packed = [self.compress(p) for p in split_planes(block, self.bits)]
            for p in packed:
                self.sink.write(p)
            self.chunks.append([len(block), *map(len, packed)])


def _open(root: str):
    """File system and path of a folder; a plain path is a local or mounted one."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(root)


def write_token_files(docs: DataFrame, tokenizer: str, root: str, end_id: int = 1,
                      bits: bool = False) -> DataFrame:
    """Write every document's ids in ascending ``doc_id`` order; return the list of files.

    Spark range-partitions the documents and each task streams its range into
    one file below ``root``, a new folder that all executors reach.  The list
    (one row per file, also stored at ``root/files``) names only the files of
    successful task attempts, so files of lost or repeated attempts are never
    read.  Null and empty texts have just the end id; an empty table has no
    files.  ``tokenizer`` is a BPE file that drops white space.
    """
    spark = docs.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _open(root)
        files.create_dir(f"{folder}/data", recursive=True)
        path = f"{folder}/data/{uuid.uuid4().hex}.ids"
        encoder = WordEncoder(tokenizer, keeps_space=False)
        doc_ids: list[int] = []
        counts: list[int] = []
        with files.open_output_stream(path) as sink:
            out, waiting = _Writer(sink, bits), np.empty(0, "<u4")
            for some_ids, texts in text_slices(batches, chars=ENCODED_CHARS):
                raw = [r + end for r in encoder.encode(texts)]
                doc_ids += some_ids
                counts += [len(r) // ID_BYTES for r in raw]
                waiting = np.concatenate([waiting, np.frombuffer(b"".join(raw), "<u4")])
                whole = len(waiting) // CHUNK * CHUNK
                out.add(waiting[:whole])
                waiting = waiting[whole:]
            out.add(waiting)
            body = len(out.chunks)
            out.add(np.array(doc_ids, "<i8").view("<u4"))
            middle = len(out.chunks)
            out.add(np.array(counts, "<u4"))
            index = json.dumps({"chunks": out.chunks, "doc_ids": body, "counts": middle}).encode()
            sink.write(index + len(index).to_bytes(_TAIL, "little"))
        if doc_ids:
            yield pa.RecordBatch.from_pylist([{
                "path": path, "first_doc": doc_ids[0], "n_docs": len(doc_ids), "n_ids": sum(counts)}])

    ordered = (docs.select("doc_id", "text").repartitionByRange(width, "doc_id")
               .sortWithinPartitions("doc_id"))
    listed = ordered.mapInArrow(write, "path string, first_doc bigint, n_docs bigint, n_ids bigint")
    listed.write.parquet(f"{root}/files")
    return spark.read.parquet(f"{root}/files")


def read_token_files(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, start, ids) of every document, read from the files below ``root``.

    ``start`` counts the ids of all documents before it in the whole store;
    ``ids`` holds little-endian uint32 values.  Chunks are decoded one by one.
    """
    listed = spark.read.parquet(f"{root}/files")
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    listed = listed.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        expand = zstandard.ZstdDecompressor().decompress
        files, _ = _open(root)
        for row in (r for b in batches for r in b.to_pylist()):
            with files.open_input_file(row["path"]) as source:
                size = source.size()
                length = int.from_bytes(source.read_at(_TAIL, size - _TAIL), "little")
                index = json.loads(source.read_at(length, size - _TAIL - length))
                chunks = index["chunks"]
                places = np.cumsum([0, *(sum(c[1:]) for c in chunks)]).tolist()

                def ids_of(first: int, last: int) -> Iterator[np.ndarray]:
                    for i in range(first, last):
                        raw, at, planes = source.read_at(places[i + 1] - places[i], places[i]), 0, []
                        for n in chunks[i][1:]:
                            planes.append(expand(raw[at:at + n]))
                            at += n
                        yield join_planes(planes, chunks[i][0])

                body, middle = index["doc_ids"], index["counts"]
                doc_ids = np.concatenate([*ids_of(body, middle)]).view("<i8").tolist()
                counts = np.concatenate([*ids_of(middle, len(chunks))]).tolist()
                start, done, have, blocks = row["start"], 0, b"", ids_of(0, body)
                out: list[tuple[int, int, bytes]] = []
                for doc, n in zip(doc_ids, counts):
                    need, parts = n * ID_BYTES, []
                    while len(have) - done < need:
                        parts.append(have[done:])
                        need -= len(have) - done
                        have, done = next(blocks).tobytes(), 0
                    parts.append(have[done:done + need])
                    done += need
                    out.append((doc, start, b"".join(parts)))
                    start += n
                    if len(out) == 500:
                        yield _token_rows(out)
                        out = []
                if out:
                    yield _token_rows(out)

    # The list is one small row per file; dealing it out one by one gives each reader a file.
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (listed.coalesce(1).repartition(width)
            .mapInArrow(read, "doc_id bigint, start bigint, ids binary"))


def _token_rows(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
        ["doc_id", "start", "ids"])


def stored_token_ids(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token-id files and describe each one as read back."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    root = fresh_path(spark, "token-files")
    write_token_files(docs, tokenizer or tokenizer_file("word_bpe_49k.json"), root)
    return read_token_files(spark, root).select(
        "doc_id", "start", F.expr(f"bigint(octet_length(ids) / {ID_BYTES})").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
