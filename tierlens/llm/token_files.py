"""Count the tokens of each document in flat token files.

Such files hold nothing but token ids, one document after the other, each closed by an
end-of-document id. They have no index, and a block of a file can begin and end anywhere. Every block
is searched on its own; a running maximum over the blocks' last separators then tells each block where
its first document began. Only those last separators of a file meet in one task, one number for a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Token ids in a block.
BLOCK = 1 << 20
#: Bytes that a task reads, in blocks.
TASK_BYTES = 1 << 27
BLOCKS = "file string, start long, ids binary"


def read_token_blocks(spark: SparkSession, path: str, width: int = 4, block: int = BLOCK) -> DataFrame:
    """The files under ``path`` as blocks: file, start (ids before it in the file) and ids.

    width: bytes of an id. Tasks read ranges of the files, whatever their length, through Arrow's file
    systems (local, HDFS, S3 and Google Cloud). A file must hold a whole number of ids.
    """
    size = block * width

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, length, start in zip(*(batch.column(c).to_pylist() for c in ("path", "length", "start")), strict=True):
                if length % width:
                    raise ValueError(f"{file} has {length} bytes, which are no whole number of ids of {width} bytes")
                # Arrow knows S3 by its own name only.
                system, name = FileSystem.from_uri(quote(file, safe="/:@").replace("s3a://", "s3://", 1))
                with system.open_input_file(name) as content:
                    yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([start]), pa.array([content.read_at(min(size, length - start * width), start * width)])], ["file", "start", "ids"])

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    tasks = -(-(files.agg(F.sum("length")).first()[0] or 1) // TASK_BYTES)
    starts = F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / size) * block, F.lit(block).cast("long"))
    return files.select("*", F.explode(starts).alias("start")).repartition(tasks, "path", "start").mapInArrow(read, BLOCKS)


def count_tokens(blocks: DataFrame, end_id: int, width: int = 4) -> DataFrame:
    """One row per document of the token files: file, start, n_tokens and closed.

    blocks: file, start and ids as in read_token_blocks, in any order, of any lengths. start is the
    position of the document's first id in its file; n_tokens leaves out the separator. Two
    separators in a row enclose an empty document. Ids after a file's last separator form a document
    that isn't closed. Blocks without ids count for nothing. Ids are unsigned and little-endian.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start, ids in zip(batch.column("file"), batch.column("start").to_pylist(), batch.column("ids"), strict=True):
                if not ids.is_valid or start is None:
                    continue
                found = np.frombuffer(ids.as_buffer(), f"<u{width}")
                if not len(found):
                    continue
                ends = np.flatnonzero(found == end_id) + start + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file.as_py()]), pa.array([start]), pa.array([start + len(found)]), pa.array([ends], pa.list_(pa.int64()))], ["file", "start", "stop", "ends"]
                )

    # Stored, because the blocks are needed again once their neighbours' separators are known.
    searched = blocks.select("file", "start", "ids").mapInArrow(search, "file string, start long, stop long, ends array<long>").checkpoint(eager=True)
    file = W.partitionBy("_file")
    last = searched.select(F.col("file").alias("_file"), F.col("start").alias("_start"), "stop", F.get("ends", F.size("ends") - 1).alias("_last"))
    edges = last.select(
        "_file",
        "_start",
        F.coalesce(F.max("_last").over(file.orderBy("_start").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("begun"),
        F.max("stop").over(file).alias("file_end"),
    )
    stitched = searched.join(edges, F.col("file").eqNullSafe(F.col("_file")) & (F.col("start") == F.col("_start")))
    begin = lambda i: F.coalesce(F.get("ends", i - 1), F.col("begun"))
    documents = F.transform("ends", lambda end, i: F.struct(begin(i).alias("start"), (end - begin(i) - 1).alias("n_tokens"), F.lit(True).alias("closed")))
    tail = begin(F.size("ends"))
    unclosed = F.struct(tail.alias("start"), (F.col("stop") - tail).alias("n_tokens"), F.lit(False).alias("closed"))
    with_tail = F.when((F.col("stop") == F.col("file_end")) & (F.col("stop") > tail), F.concat(documents, F.array(unclosed))).otherwise(documents)
    return stitched.select("file", F.inline(with_tail))
