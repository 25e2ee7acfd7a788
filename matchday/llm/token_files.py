"""Tokenised corpora as flat binary files that training jobs memory-map.

A folder holds, for each file number ``k``:

* ``k.ids``: the token ids of the file's documents one after the other, as
  little-endian unsigned integers (16 bits when the vocabulary allows, else 32);
* ``k.offsets``: where each document starts in ``k.ids``, in tokens, and the
  end of the last one, as little-endian unsigned 64-bit integers;
* ``k.docs``: the document ids as little-endian signed 64-bit integers (the
  smallest integer stands for a null id);

and ``manifest``, a Parquet table with a row per file: its number, documents,
tokens, and ``base``, the number of tokens in all files before it. Documents
are in ascending order of their id across the files.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchday.llm.files import new_folder, replaced, store
from matchday.llm.tokens import END_ID, word_encoder

NULL_ID = np.iinfo(np.int64).min


def _put(folder: str, name: str, values: np.ndarray) -> None:
    with replaced(folder, name) as out:
        out.write(values.tobytes())


def _map(folder: str, name: str, dtype: str) -> np.ndarray:
    """A file's integers: memory-mapped on a mounted folder, else read from the store."""
    system, path = store(folder)
    if isinstance(system, fs.LocalFileSystem):
        with pa.memory_map(f"{path}/{name}") as source:
            return np.frombuffer(source.read_buffer(), dtype)
    with system.open_input_file(f"{path}/{name}") as source:
        return np.frombuffer(source.read(), dtype)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, files: int | None = None) -> DataFrame:
    """Encode all ``docs`` (doc_id, text) into ``folder`` and return the manifest.

    Every document ends with the end id; a null text is an empty one. Rows
    that repeat a doc_id stand side by side, ordered by text. ``files``
    defaults to the session's number of shuffle partitions.
    """
    spark = docs.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    new_folder(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = word_encoder(tokenizer), TaskContext.get().partitionId()
        dtype = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1)))
        first = next(rows, None)
        if first:
            sizes, names = [0], []
            with replaced(folder, f"{number}.ids") as out:  # ids leave memory as they are made
                for name, text in chain([first], rows):
                    own = np.append(encoder.encode(text.as_py() or ""), END_ID).astype(dtype)
                    out.write(own.tobytes())
                    sizes.append(len(own))
                    names.append(name)
            offsets = np.cumsum(np.array(sizes, "<u8"), dtype="<u8")
            _put(folder, f"{number}.offsets", offsets)
            _put(folder, f"{number}.docs", np.array([NULL_ID if n is None else n for n in names], "<i8"))
            yield pa.RecordBatch.from_pydict({
                "file": pa.array([number], pa.int32()), "documents": pa.array([len(names)], pa.int64()),
                "tokens": pa.array([int(offsets[-1])], pa.int64()), "width": pa.array([int(dtype[-1])], pa.int32())})

    ordered = (docs.select("doc_id", "text").repartitionByRange(files, "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    written = ordered.mapInArrow(write, "file int, documents bigint, tokens bigint, width int")
    written.write.parquet(f"{folder}/sizes")
    # One row per file, so one task can sum them up.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.parquet(f"{folder}/sizes").withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
     .write.parquet(f"{folder}/manifest"))
    return spark.read.parquet(f"{folder}/manifest")


def map_token_files(spark: SparkSession, folder: str, schema: str,
                    convert: Callable[[np.ndarray], object], kind: pa.DataType) -> DataFrame:
    """One row per document: doc_id, start, n_tokens, and what ``convert`` makes of its ids.

    ``start`` counts the tokens of all documents before it in the corpus.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = _map(folder, f"{row['file']}.ids", f"<u{row['width']}")
                offsets = _map(folder, f"{row['file']}.offsets", "<u8").astype(np.int64)
                names = _map(folder, f"{row['file']}.docs", "<i8")
                for first in range(0, len(names), 1000):
                    own = range(first, min(first + 1000, len(names)))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(names[own.start:own.stop], mask=names[own.start:own.stop] == NULL_ID),
                        pa.array(offsets[own.start:own.stop] + row["base"]),
                        pa.array(np.diff(offsets[own.start:own.stop + 1])),
                        pa.array([convert(ids[offsets[k]:offsets[k + 1]]) for k in own], kind),
                    ], names=["doc_id", "start", "n_tokens", schema.split()[0]])

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "base", "width")
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (manifest.repartition(files, "file")
            .mapInArrow(read, f"doc_id bigint, start bigint, n_tokens bigint, {schema}"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder with their ids."""
    return map_token_files(spark, folder, "ids array<int>", lambda ids: ids.astype(np.int32), pa.list_(pa.int32()))


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder with the checksum of their ids as unsigned 32-bit integers."""
    return map_token_files(spark, folder, "ids_crc32 bigint", lambda ids: zlib.crc32(ids.astype("<u4")), pa.int64())
