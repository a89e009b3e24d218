"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharelens.operators.checkpoints import checkpoint_dir

# Text handled at once inside a task, so that the working arrays of a slice
# stay small whatever the size of the Arrow batches. One text is never cut.
SLICE_BYTES = 2 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet data set ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    This cuts the lineage: what follows reads files that outlive any executor,
    and several readers cost one computation.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Columns key, text, document: whole rows under a unique, ordered key.

    The key orders rows by id (null ids last) and then by place, so rows that
    repeat an id, or have none, can still be told apart. Extra columns travel
    inside ``document`` and cannot clash with an operator's own.

    A row read from files is named for its place there, which every later
    read finds again; other tables are written to files first.
    """
    try:
        place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("line"))
        key = F.struct(F.col(id).isNull().alias("no_id"), F.col(id).alias("id"), place.alias("row"))
        return docs.select(key.alias("key"), F.col(text).alias("text"), F.struct(*docs.columns).alias("document"))
    except AnalysisException:  # no files to name places in
        return numbered(materialize(docs, "documents"), text, id)


def keep(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents of ``numbered`` rows whose place is in ``kept`` (column row)."""
    wanted = kept.select(F.col("row").alias("kept_row"))
    return rows.join(wanted, rows["key.row"] == wanted["kept_row"], "left_semi").select("document.*")


def held_out(id: Column) -> Column:
    """True for the fifth of the ids that no model learns from."""
    return F.crc32(id.cast("string").cast("binary")) % 5 == 0


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``limit`` bytes; null texts become empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def unique_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, each word's place among them, and each text's first word's place.

    Words are runs without ASCII white space. The last array has one more
    entry than there are texts.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = lists.flatten()
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts -= starts[0]
    full = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    if not full.all():  # a text without words is split into one empty string
        starts = np.concatenate([[0], np.cumsum(full)])[starts]
        words = words.filter(pa.array(full))
    coded = words.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), starts


def evenly_drawn(docs: DataFrame, label: str, rows: int, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Columns text, label: at most ``rows`` different documents with a label, none held out.

    Every label has an even share, and what rare labels leave goes to the
    others, so that none is missing however rare it is. The labels themselves
    must be few. Documents are drawn by a hash, so the draw repeats.
    """
    known = docs.where(F.col(label).isNotNull() & ~held_out(F.col(id))).select(
        F.col(label).alias("label"), F.col(text).alias("text"), F.xxhash64(id, text).alias("draw")
    )
    counts = known.select("label", "draw").distinct().groupBy("label").count().collect()
    shares, left = [], rows
    for done, (name, count) in enumerate(sorted(counts, key=lambda row: (row[1], row[0]))):
        share = min(count, -(-left // (len(counts) - done)))
        left -= share
        # Hashes up to the limit hold the share with some to spare; ranks then cut it exactly.
        part = min(1.0, (share + 6 * share**0.5 + 20) / count)
        shares.append((name, share, min(int(part * 2**64) - 2**63, 2**63 - 1)))
    wanted = docs.sparkSession.createDataFrame(shares, f"label {known.schema['label'].dataType.simpleString()}, share bigint, last bigint")
    near = known.join(F.broadcast(wanted), "label").where("draw <= last").dropDuplicates(["label", "draw"])
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    return near.withColumn("rank", rank).where("rank <= share").select("text", "label")


def labelled(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, text: str = "text", id: str = "doc_id", **more: Column
) -> DataFrame:
    """Columns text, label and ``more`` of documents to learn from: at most ``rows``, none held out.

    The labelled ids are drawn by a hash, so the draw repeats. That bound makes
    them small enough to broadcast whatever the size of the tables. It holds
    for the documents too, as many of them may share an id.
    """
    drawn = (
        labels.where(F.col(label).isNotNull() & ~held_out(F.col(id)))
        .select(F.col(id).alias("labelled_id"), F.col(label).alias("label")).distinct()
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(rows)
    )
    own = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), *[value.alias(name) for name, value in more.items()])
    found = own.join(F.broadcast(drawn), F.col("id") == F.col("labelled_id"))
    return found.orderBy(F.xxhash64("id", "text"), "label").limit(rows).select("text", "label", *more)
