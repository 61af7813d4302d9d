"""One headed CSV file per recording and topic, written by executors.

Spark's CSV writer produces folders of part files; exports need one named
file per recording and topic.  Rows are formatted JVM-side (``to_csv``),
shuffled by target path and sorted, then each task streams its files out
through ``pyarrow.fs`` (local, HDFS or object stores), one file at a time.  Long files are
written in parts by several tasks and then joined.

Existing files are never overwritten: which targets already exist is decided
once, before any file is written, and recorded in a small table.  Each file is
written under a temporary name and then renamed, so a retried task replaces
only its own unfinished output.  No file is written for a target with no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import write_tasks

CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_line(columns: list[str]) -> Column:
    """The CSV text of ``columns`` on one row (nulls empty, quotes doubled when needed)."""
    return F.to_csv(F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in columns]), CSV_OPTIONS)


def header_line(columns: list[str]) -> str:
    out = []
    for c in columns:
        out.append('"' + c.replace('"', '""') + '"' if any(ch in c for ch in ',"\n') else c)
    return ",".join(out)


def _fs_opener(out_root: str):
    """A function returning ``(filesystem, base path)`` for ``out_root``, safe to ship to executors."""
    def open_fs():
        from pyarrow import fs as pafs
        root = out_root.rstrip("/")
        if root.startswith("file:"):
            local = root[len("file:"):]
            while local.startswith("//"):
                local = local[1:]
            return pafs.LocalFileSystem(), local
        if "://" in root:
            return pafs.FileSystem.from_uri(root)
        return pafs.LocalFileSystem(), root
    return open_fs


def existing_targets(spark: SparkSession, targets: DataFrame, out_root: str) -> DataFrame:
    """``targets`` with ``existed``: whether ``<out_root>/<path>`` is already a file."""
    import pyarrow as pa

    open_fs = _fs_opener(out_root)

    def check(batches):
        from pyarrow import fs as pafs
        filesystem, base = open_fs()
        for batch in batches:
            paths = batch.column("path").to_pylist()
            infos = filesystem.get_file_info([base + "/" + p.lstrip("/") for p in paths]) if paths else []
            flags = [i.type != pafs.FileType.NotFound for i in infos]
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(flags, pa.bool_())],
                                             names=["path", "existed"])

    return targets.select("path").mapInArrow(check, "path string, existed boolean")


# Positions (``seq``) of one file that one task sorts and writes; longer files are written in parts.
POSITIONS_PER_PART = 1 << 20


def _write_runs(out_root: str, work: str, header_text: dict[str, str]):
    """A function that writes sorted lines: whole files to their targets, parts of longer ones below ``work``."""
    import pyarrow as pa
    import pyarrow.compute as pc

    open_out, open_work = _fs_opener(out_root), _fs_opener(work)

    def write(batches):
        import uuid
        (out, base), (parts_fs, parts_base) = open_out(), open_work()
        current, stream, tmp, target, done = None, None, None, None, []

        def close():
            if stream is not None:
                stream.close()
                if target is not None:
                    out.move(tmp, target)

        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            paths, parts = batch.column("path"), batch.column("part")
            # Rows arrive sorted by path and part: each run of one part is written with a single call.
            changed = pc.or_(*[pc.fill_null(pc.not_equal(c.slice(1), c.slice(0, n - 1)), False) for c in (paths, parts)])
            bounds = [0, *[i + 1 for i in pc.indices_nonzero(changed).to_pylist()], n]
            for a, b in zip(bounds[:-1], bounds[1:]):
                key = (paths[a].as_py(), parts[a].as_py())
                if key != current:
                    close()
                    current, header = key, batch.column("header_key")[a].as_py()
                    if batch.column("whole")[a].as_py():
                        target = base + "/" + key[0].lstrip("/")
                        parent, name = target.rsplit("/", 1)
                        out.create_dir(parent, recursive=True)
                        tmp = f"{parent}/.{name}.{uuid.uuid4().hex}.tmp"
                        stream = out.open_output_stream(tmp)
                        stream.write((header_text[header] + "\n").encode("utf-8"))
                        done.append([*key, None, header, 0])
                    else:
                        target, file = None, f"{uuid.uuid4().hex}.part"
                        parts_fs.create_dir(f"{parts_base}/parts", recursive=True)
                        stream = parts_fs.open_output_stream(f"{parts_base}/parts/{file}")
                        done.append([*key, file, header, 0])
                texts = pc.fill_null(batch.column("line").slice(a, b - a), "").to_pylist()
                stream.write(("\n".join(texts) + "\n").encode("utf-8"))
                done[-1][-1] += b - a
        close()
        columns = list(zip(*done)) or [()] * 5
        types = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["path", "part", "file", "header_key", "written"])

    return write


def _join_parts(out_root: str, work: str, header_text: dict[str, str]):
    """A function that joins the parts of each file, which arrive in order, under its header."""
    import pyarrow as pa

    open_out, open_work = _fs_opener(out_root), _fs_opener(work)

    def join(batches):
        import shutil
        import uuid
        (out, base), (parts_fs, parts_base) = open_out(), open_work()
        current, stream, tmp, joined = None, None, None, []

        def close():
            if stream is not None:
                stream.close()
                out.move(tmp, base + "/" + current.lstrip("/"))
                joined.append(current)

        for batch in batches:
            for row in batch.to_pylist():
                if row["path"] != current:
                    close()
                    current = row["path"]
                    parent, name = (base + "/" + current.lstrip("/")).rsplit("/", 1)
                    out.create_dir(parent, recursive=True)
                    tmp = f"{parent}/.{name}.{uuid.uuid4().hex}.tmp"
                    stream = out.open_output_stream(tmp)
                    stream.write((header_text[row["header_key"]] + "\n").encode("utf-8"))
                with parts_fs.open_input_stream(f"{parts_base}/parts/{row['file']}") as part:
                    shutil.copyfileobj(part, stream, 1 << 23)
        close()
        yield pa.RecordBatch.from_arrays([pa.array(joined, pa.string())], names=["path"])

    return join


def write_text_files(spark: SparkSession, lines: DataFrame, out_root: str, headers: dict[str, str],
                     work: str, positions_per_part: int = POSITIONS_PER_PART) -> DataFrame:
    """Write ``<out_root>/<path>`` for every path of ``lines``; return ``(path, row_count, status)``.

    ``lines`` has ``path``, ``header_key`` (a key of ``headers``), ``seq``
    (row order within the file) and ``line`` (the formatted text).  ``status``
    is ``written`` or ``kept`` (the file existed before the run; ``row_count`` 0).
    A file whose ``seq`` spans more than ``positions_per_part`` is sorted and written in parts
    by several tasks; the parts are then copied together in order.
    """
    part = F.floor(F.col("seq") / F.lit(positions_per_part))
    targets = lines.groupBy("path").agg(F.count(F.lit(1)).alias("rows"), (F.min(part) == F.max(part)).alias("whole"))
    existed = existing_targets(spark, targets, out_root)
    targets.join(existed, "path").write.parquet(f"{work}/targets")
    plan = spark.read.parquet(f"{work}/targets")
    todo = lines.join(plan.where(~F.col("existed")).select("path", "whole"), "path")
    todo = todo.select("path", part.alias("part"), "whole", "header_key", "seq", "line")
    tasks = write_tasks(spark)
    by_part = todo.repartition(tasks, "path", "part") if tasks else todo.repartition("path", "part")
    ordered = by_part.sortWithinPartitions("path", "part", "seq")
    (ordered.mapInArrow(_write_runs(out_root, work, dict(headers)), "path string, part bigint, file string, header_key string, written bigint")
     .write.parquet(f"{work}/written"))
    written = spark.read.parquet(f"{work}/written")
    parts = written.where(F.col("file").isNotNull()).repartition("path").sortWithinPartitions("path", "part")
    parts.mapInArrow(_join_parts(out_root, work, dict(headers)), "path string").write.parquet(f"{work}/joined")
    report = plan.join(written.groupBy("path").agg(F.sum("written").alias("written")), "path", "left")
    return report.select("path", F.when(F.col("existed"), F.lit(0)).otherwise(F.col("written")).cast("bigint")
                         .alias("row_count"),
                         F.when(F.col("existed"), F.lit("kept")).otherwise(F.lit("written")).alias("status"))
