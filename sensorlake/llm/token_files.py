"""Token ids in flat binary files that training jobs can memory-map.

A data set is a folder of file triples, one per partition, in ascending document order:
``.ids`` (unsigned 16- or 32-bit numbers, little-endian, documents back to back), ``.offsets`` (unsigned
64-bit, one more than there are documents) and ``.docs`` (signed 64-bit document ids).
The manifest, a Parquet table beside them, names the files that count and each partition's first position in the whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.storage import local_or_remote, stored
from sensorlake.llm.token_cache import WordEncoder

_FILES = "part long, name string, item_bytes int, n_docs long, n_null_ids long, n_tokens long"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode every text, end it with ``end_id`` and write the files and their manifest below ``path``.

    Documents are ordered by ``doc_id`` (NULL first), then by text; NULL texts count as empty.  A task writes
    under a name of its own and only files of finished tasks enter the manifest, so a repeated task does no harm.
    """
    import pyarrow as pa

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np
        from pyspark import TaskContext

        encoder, end = WordEncoder.load(tokenizer), end_id.to_bytes(4, "little")
        kind = "<u2" if max(encoder.n_ids, end_id + 1) <= 1 << 16 else "<u4"
        files, folder = local_or_remote(path)
        name = uuid.uuid4().hex
        ids_file = offsets_file = docs_file = None
        n_docs = n_null = n_tokens = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if ids_file is None:
                files.create_dir(folder, recursive=True)
                ids_file, offsets_file, docs_file = (files.open_output_stream(f"{folder}/{name}.{x}") for x in ("ids", "offsets", "docs"))
                offsets_file.write(np.zeros(1, "<u8").tobytes())
            doc_ids = batch.column(0)
            n_null += doc_ids.null_count
            docs_file.write(doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            for at in range(0, batch.num_rows, 256):
                encoded = [x + end for x in encoder.encode(batch.column(1).slice(at, 256).to_pylist())]
                ids_file.write(np.frombuffer(b"".join(encoded), "<u4").astype(kind).tobytes())
                ends = n_tokens + np.cumsum([len(x) // 4 for x in encoded])
                offsets_file.write(ends.astype("<u8").tobytes())
                n_tokens = int(ends[-1])
            n_docs += batch.num_rows
        if n_docs:
            for f in (ids_file, offsets_file, docs_file):
                f.close()
            row = (TaskContext.get().partitionId(), name, np.dtype(kind).itemsize, n_docs, n_null, n_tokens)
            yield pa.RecordBatch.from_pylist([dict(zip(("part", "name", "item_bytes", "n_docs", "n_null_ids", "n_tokens"), row))],
                                             schema=pa.schema([("part", pa.int64()), ("name", pa.string()), ("item_bytes", pa.int32()),
                                                               ("n_docs", pa.int64()), ("n_null_ids", pa.int64()), ("n_tokens", pa.int64())]))

    in_order = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    written = stored(in_order.mapInArrow(write, _FILES), "token-manifest")
    # One row per partition; each base is the sum of the partitions before it.
    before = Window.orderBy("part")
    based = written.select("*", (F.sum("n_tokens").over(before) - F.col("n_tokens")).alias("first_token"))
    based.coalesce(1).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` in the whole, ``n_tokens``, ``ids`` (unsigned 32-bit, little-endian)."""
    import pyarrow as pa

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        files, folder = local_or_remote(path)

        def mapped(name: str, kind: str):
            whole = f"{folder}/{name}"
            if files.type_name == "local":
                return np.memmap(whole, kind, "r")
            with files.open_input_file(whole) as f:
                return np.frombuffer(f.read(), kind)

        for row in (r for batch in batches for r in batch.to_pylist()):
            ids, offsets, docs = (mapped(f"{row['name']}.{x}", k) for x, k in (("ids", f"<u{row['item_bytes']}"), ("offsets", "<u8"), ("docs", "<i8")))
            for a in range(0, row["n_docs"], 512):
                b = min(a + 512, row["n_docs"])
                ends = offsets[a:b + 1].astype(np.int64)
                null = np.arange(a, b) < row["n_null_ids"]  # they come first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[a:b], mask=null), pa.array(row["first_token"] + ends[:-1]), pa.array(np.diff(ends)),
                     pa.array([ids[i:j].astype("<u4").tobytes() for i, j in zip(ends, ends[1:])], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    manifest = spark.read.parquet(f"{path}/manifest")
    spread = manifest.repartition(spark.sparkContext.defaultParallelism * 2, "name")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digest(docs: DataFrame, path: str, tokenizer: str) -> DataFrame:
    """Write the token files of ``docs`` below ``path`` and report per document what they hold."""
    write_token_files(docs, path, tokenizer)
    return read_token_files(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
