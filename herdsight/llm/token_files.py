"""Token files: flat unsigned integers and 64-bit document offsets, for memory-mapped reading.

Documents are written in ascending order of id.  Each task writes one part: `.tokens` holds the
ids of its documents one after another, `.offsets` where each document starts and the last one
ends, counted from the part's first token, and `.docs` the document ids.  The parts' bases, the
tokens before each part, are prefix sums over the parts and are kept in the list of parts.

A part is written under a passing name and then moved to its own, so that a repeated task
replaces it by the same bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from herdsight.llm.encode import column_encoder
from herdsight.llm.shared import materialize

NO_ID = np.iinfo(np.int64).min  # stands for a null document id
TOKENS_AT_ONCE = 1 << 22


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write docs to folder and return the list of parts: part, documents, tokens, base, path.

    Null texts count as empty: end_id alone.  Rows without an id come first; repeated rows are
    written as often as they occur.  Ids are integers, and an empty table gives no parts.
    The folder is a path or URI that all executors reach.
    """
    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id", "text")
    parts = materialize(ordered.mapInArrow(
        lambda batches: _write_part(batches, folder, tokenizer_path, end_id),
        "part int, documents long, tokens long, path string"), "token-parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(parts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents of the listed parts: id, start (tokens of all documents before it), n_tokens, tokens.

    tokens holds little-endian unsigned 32-bit integers, whatever the width in the files.
    """
    listed = materialize(parts.select("path", "base"), "token-parts")
    return listed.repartition(max(1, listed.count())).mapInArrow(
        _read_parts, "id long, start long, n_tokens long, tokens binary").withColumnRenamed("id", id_col)


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _write_part(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, part = column_encoder(tokenizer_path), TaskContext.get().partitionId()
    width = np.uint16 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32
    files, root = _open_folder(folder)
    files.create_dir(root, recursive=True)
    final, passing = f"{root}/part-{part:06d}", f"{root}/.part-{part:06d}-{uuid.uuid4().hex}"
    documents = tokens = 0
    with files.open_output_stream(f"{passing}.tokens") as ids, files.open_output_stream(f"{passing}.offsets") as offsets, \
            files.open_output_stream(f"{passing}.docs") as names:
        offsets.write(np.zeros(1, "<i8").tobytes())
        for batch in batches:
            some, counts = encoder.encode(batch.column(1), end_id)
            ids.write(some.astype(width).tobytes())
            offsets.write((tokens + np.cumsum(counts)).astype("<i8").tobytes())
            names.write(batch.column(0).fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
            documents, tokens = documents + len(counts), tokens + len(some)
    for kind in ("tokens", "offsets", "docs"):
        files.move(f"{passing}.{kind}", f"{final}.{kind}") if documents else files.delete_file(f"{passing}.{kind}")
    if documents:
        path = f"{folder}/part-{part:06d}"
        yield pa.RecordBatch.from_pylist([{"part": part, "documents": documents, "tokens": tokens, "path": path}],
                                         pa.schema([("part", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64()), ("path", pa.string())]))


def open_part(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, offsets and document ids of one part; memory-mapped where the file system allows it."""
    files, name = _open_folder(path)

    def column(kind: str, width: np.dtype) -> np.ndarray:
        if isinstance(files, fs.LocalFileSystem):
            return np.memmap(f"{name}.{kind}", width, "r")
        with files.open_input_file(f"{name}.{kind}") as f:
            return np.frombuffer(f.read(), width)

    offsets = column("offsets", np.dtype("<i8"))
    size = files.get_file_info(f"{name}.tokens").size // int(offsets[-1])
    return column("tokens", np.dtype(f"<u{size}")), offsets, column("docs", np.dtype("<i8"))


def _read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            tokens, offsets, names = open_part(row["path"])
            steps = np.unique(np.searchsorted(offsets, np.arange(0, offsets[-1], TOKENS_AT_ONCE), "right") - 1)
            for a, b in zip(steps, [*steps[1:], len(names)]):
                ends = offsets[a:b + 1]
                some = tokens[ends[0]:ends[-1]].astype("<u4")
                ids = pa.array(names[a:b], mask=names[a:b] == NO_ID)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(ends[:-1] + row["base"]), pa.array(np.diff(ends)), binary_column(some, np.diff(ends))],
                    ["id", "start", "n_tokens", "tokens"])


def binary_column(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value of 32-bit ids for each count, cut from ids in order."""
    ends = np.concatenate([[0], np.cumsum(counts) * 4]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(ids)]).cast(pa.binary())
