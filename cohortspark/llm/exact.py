"""Exact deduplication with streaming state, on Spark's own functions alone.

A Structured Streaming aggregation over the documents' digests keeps one entry for each distinct text in a
RocksDB state store, without expiry: the digest, the id of the document that stays and where that document lies
(file and row). The state is read back as a table. Where a digest has occurred more than once, the texts
themselves are compared, byte for byte, so a collision of digests can't drop a document. Texts without a copy stay
where they are. State that is kept in a folder of its own lets later batches find copies of earlier documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.session import checkpoint, stage_folder

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FILTER_BITS = 1 << 27  # 16 MB, which travel to every executor


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def location(docs: DataFrame) -> Column:
    """The file of each row that was read from files, and its position there."""
    meta = docs.metadataColumn("_metadata")
    return F.struct(meta["file_path"].alias("file"), meta["row_index"].alias("row"))


def with_location(docs: DataFrame, from_files: bool) -> tuple[DataFrame, Column]:
    """``docs`` read from files, and their ``location``. Rows that aren't ``from_files`` as they are
    are written out first: those made from one row of a file would share its place."""
    if not from_files:
        docs = checkpoint(docs)
    return docs, location(docs)


def possibly_in(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't in ``wanted``, found without moving any of them: each wanted key
    sets one of ``FILTER_BITS`` bits. The more keys there are, the more other rows stay."""
    def slot(k: Column) -> Column:
        return F.pmod(F.xxhash64(k), F.lit(FILTER_BITS)) + 1

    bits = wanted.select(F.bitmap_bucket_number(slot(wanted_key)).alias("_bucket"), F.bitmap_bit_position(slot(wanted_key)).alias("_bit")) \
        .repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    position = F.bitmap_bit_position(slot(key)).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.pmod(F.floor(byte / F.pow(F.lit(2), F.pmod(position, F.lit(8)))), F.lit(2)) == 1
    return rows.join(F.broadcast(bits), (F.bitmap_bucket_number(slot(key)) == F.col("_bucket")) & is_set, "left_semi")


def keeper() -> Column:
    """Of equal texts, the document of the earliest batch, and there the one with the largest id."""
    return F.max(F.struct((-F.col("batch")).alias("age"), "doc_id", "place")).alias("keeper")


def seen_digests(entries: DataFrame, source: str, state: str) -> DataFrame:
    """Stream the ``entries`` (digest, doc_id, place, batch) that are new in the folder ``source`` through the state in the folder
    ``state``, and return all of it: for each digest the entry that stays and the number of entries."""
    spark = entries.sparkSession
    session = spark.newSession()  # the state store is chosen for this stream only
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Else every partition's store reserves several megabytes of disk, however little it holds.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    seen = session.readStream.schema(entries.schema).parquet(source).groupBy("digest").agg(keeper(), F.count("*").alias("n"))
    seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", state) \
        .trigger(availableNow=True).start().awaitTermination()
    stored = spark.read.format("statestore").load(state)
    stays, n = stored.schema["value"].dataType.names
    return stored.select(F.col("key.digest").alias("digest"), F.col(f"value.{stays}").alias("keeper"),
                         F.col(f"value.{n}").alias("n"))


def _next_batch(spark: SparkSession, source: str) -> int:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return 0
    last = spark.read.schema("batch int").parquet(source).agg(F.max("batch")).first()[0]
    return 0 if last is None else last + 1


def _texts_of(entries: DataFrame, text: str) -> DataFrame:
    """``entries`` with the texts at their places."""
    files = [r.file for r in entries.select("place.file").distinct().collect()]
    if not files:
        return entries.withColumn("text", F.lit(""))
    docs = entries.sparkSession.read.parquet(*files)
    docs = docs.select(location(docs).alias("place"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return possibly_in(docs, F.col("place"), entries, F.col("place")).join(entries, "place")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digest: Callable[[Column], Column] = sha256,
                     from_files: bool = False, state: str | None = None) -> DataFrame:
    """(doc_id, place, keep_id, group_size, kept, digest) for every row of ``docs``.

    Texts are equal when all their bytes are; null counts as empty. Of equal texts the row with the
    largest doc_id is kept; rows that repeat that id too are told apart by their place, and one of them
    is kept. A null id is smaller than any other. An empty table gives an empty result. Other columns
    are not read. ``from_files`` says that ``docs`` are the rows of files as they were read, which saves writing them out.

    ``state`` names a folder that keeps what has been seen from one call to the next. Texts of earlier batches then
    stay, and their copies in ``docs`` go; ``group_size`` counts the rows so far. The Parquet files of earlier batches must
    still be there. A batch that is given again, as after a failure, has the same rows kept, but they count twice.
    One call at a time may use a state.
    """
    if state and not from_files:
        raise ValueError("documents must be rows of files that stay, for a state to refer to them")
    docs, place = with_location(docs, from_files)
    spark = docs.sparkSession
    state = state or stage_folder(spark)
    source = f"{state}/entries"
    batch = _next_batch(spark, source)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), place.alias("place"),
                       F.lit(batch).alias("batch"))
    rows = rows.withColumn("digest", digest(F.col("text")))
    entries = rows.select("digest", "doc_id", "place", "batch")
    entries.write.mode("append").parquet(source)
    entries = spark.read.schema(entries.schema).parquet(source)
    earlier, entries = entries.filter(F.col("batch") < batch), entries.filter(F.col("batch") == batch)
    if entries.isEmpty():
        return _decided(entries.withColumns({"keeper": F.struct("doc_id", "place"), "n": F.lit(0).cast("long")}))
    seen = checkpoint(seen_digests(entries, source, f"{state}/seen"))
    hits = seen.filter("n > 1").select("digest")
    texts = possibly_in(rows, F.col("digest"), hits, F.col("digest"))
    if batch:
        again = checkpoint(earlier.join(hits.join(entries, "digest", "left_semi"), "digest", "left_semi"))
        texts = texts.unionByName(_texts_of(again, text))
    # Copies collapse to one row in each task before anything moves, however many there are.
    differ = checkpoint(texts.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b"))
                        .filter("a <> b").select("digest"))
    if differ.isEmpty():
        return _decided(entries.join(seen, "digest"))
    alike = entries.join(seen, "digest").join(differ, "digest", "left_anti")
    unlike = texts.join(differ, "digest")
    by_text = unlike.groupBy("digest", "text").agg(keeper(), F.count("*").alias("n"))
    return _decided(alike.unionByName(unlike.filter(F.col("batch") == batch).join(by_text, ["digest", "text"]).drop("text")))


def _decided(rows: DataFrame) -> DataFrame:
    return rows.select("doc_id", "place", F.col("keeper.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
                       F.struct("doc_id", "place").eqNullSafe(F.struct("keeper.doc_id", "keeper.place")).alias("kept"), "digest")


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", from_files: bool = False,
                          state: str | None = None) -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns."""
    if state and not from_files:
        raise ValueError("documents must be rows of files that stay, for a state to refer to them")
    docs, place = with_location(docs, from_files)
    dropped = exact_duplicates(docs, doc_id, text, from_files=True, state=state).filter("not kept").select(F.col("place").alias("dropped_place"))
    return docs.join(dropped, place == F.col("dropped_place"), "left_anti")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact-duplicate group of every document, and which document of it stays."""
    found = exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), from_files=True)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
