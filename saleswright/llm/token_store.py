"""Token ids in raw files, with keyed access.

A store is a folder of ``ids-NNNNN`` files and of ``index-NNNNN`` files. An
``ids`` file begins with the width of an id in bytes, 2 or 4, as four bytes.
The ids of some documents follow, end to end, as little-endian unsigned
integers. An ``index`` file maps document keys to places in them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleswright.llm.key_index import KeyIndex, key_hashes
from saleswright.llm.storage import make_folder, open_file, stored, write_bytes
from saleswright.llm.subwords import encoder, read_definition

INDEX_KEYS = 100_000
_RECORDS = "doc_id long, copy long, shard long, offset long, n_tokens long"
_FLUSH_BYTES = 8 << 20
_HEADER = 4
#: Stands for a null id in key hashes, so it can't be the id of a document.
_NO_ID = -(2**63)


def _columns(batch, *names: str) -> list[np.ndarray]:
    return [batch.column(n).to_numpy(zero_copy_only=False) for n in names]


def _write_shards(folder: str, definition, end: bytes, width: int):
    def write(batches):
        context = TaskContext.get()
        shard, records = context.partitionId(), []

        def payload():
            encode, offset, last, copy, held = encoder(definition.value).encode, 0, (), 0, []
            size = 0
            yield np.array([width], "<u4").tobytes()
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    ids = encode(text.as_py()) + end
                    copy, last = (copy + 1 if last == (doc_id,) else 0), (doc_id,)
                    records.append((doc_id, copy, shard, offset, len(ids) // 4))
                    offset += len(ids) // 4
                    held.append(np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes())
                    size += len(held[-1])
                    if size > _FLUSH_BYTES:
                        yield b"".join(held)
                        held, size = [], 0
            yield b"".join(held)

        write_bytes(f"{folder}/ids-{shard:05d}", payload(), context.taskAttemptId())
        columns = list(zip(*records)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "copy", "shard", "offset", "n_tokens"])

    return write


def _write_index(folder: str):
    def write(table: pa.Table) -> pa.Table:
        known = table.set_column(table.column_names.index("doc_id"), "doc_id", table.column("doc_id").fill_null(_NO_ID))
        doc_id, copy, shard, offset, n_tokens = _columns(known, "doc_id", "copy", "shard", "offset", "n_tokens")
        index = KeyIndex.build(key_hashes(doc_id, copy), {"shard": shard, "offset": offset, "n_tokens": n_tokens})
        part = table.column("part")[0].as_py()
        write_bytes(f"{folder}/index-{part:05d}", [index.to_bytes()], TaskContext.get().taskAttemptId())
        return pa.table({"part": [part], "keys": [len(doc_id)]})

    return write


def _part(parts: int):
    return F.pmod(F.xxhash64("doc_id", "copy"), F.lit(parts))


def write_store(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into a new store, by ascending id.

    Null ids come first, null texts are the end id alone, and rows that repeat
    an id are numbered as copies 0, 1 and so on, in order of text length.
    Returns the store's contents: ``part`` of the index, ``doc_id``, ``copy``,
    ``start`` (ids of all documents before it).
    """
    spark = docs.sparkSession
    make_folder(folder)
    text = read_definition(tokenizer_file)
    width = 2 if max(end_id, encoder(text).largest_id) < 1 << 16 else 4
    definition = spark.sparkContext.broadcast(text)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.length("text"))
    write = _write_shards(folder, definition, np.array([end_id], "<u4").tobytes(), width)
    records = stored(ordered.mapInArrow(write, _RECORDS), "token-records")
    shards = records.groupBy("shard").agg(F.sum("n_tokens").alias("n"), F.count("*").alias("docs"))
    shards = stored(shards.withColumn("shard_start", F.sum("n").over(Window.orderBy("shard")) - F.col("n")), "token-shards")
    parts = 1 + (shards.agg(F.sum("docs")).first()[0] or 0) // INDEX_KEYS
    keyed = records.withColumn("part", _part(parts))
    stored(keyed.groupBy("part").applyInArrow(_write_index(folder), "part long, keys long"), "token-index")
    return keyed.join(shards, "shard").select("part", "doc_id", "copy", (F.col("shard_start") + F.col("offset")).alias("start"))


def _locate(folder: str):
    def locate(table: pa.Table) -> pa.Table:
        with open_file(f"{folder}/index-{table.column('part')[0].as_py():05d}") as file:
            index = KeyIndex.from_bytes(file.read())
        plain = table.set_column(table.column_names.index("doc_id"), "doc_id", table.column("doc_id").fill_null(_NO_ID))
        known, values = index.look_up(key_hashes(*_columns(plain, "doc_id", "copy")))
        found = table.filter(pa.array(known))
        for name in ("shard", "offset", "n_tokens"):
            found = found.append_column(name, pa.array(values[name], pa.int64()))
        return found.select(["doc_id", "copy", "start", "shard", "offset", "n_tokens"])

    return locate


def _read_ids(folder: str):
    def read(batches):
        shard, file, width = None, None, 4
        for batch in batches:
            rows, ids, held = batch.num_rows, [], 0
            first = 0
            for i, (at, offset, n) in enumerate(zip(*_columns(batch, "shard", "offset", "n_tokens"))):
                if at != shard:
                    if file:
                        file.close()
                    shard, file = at, open_file(f"{folder}/ids-{at:05d}")
                    width = int.from_bytes(file.read(_HEADER), "little")
                file.seek(_HEADER + width * int(offset))
                ids.append(np.frombuffer(file.read(width * int(n)), f"<u{width}").astype("<u4").tobytes())
                held += len(ids[-1])
                if held > _FLUSH_BYTES or i == rows - 1:
                    part = batch.slice(first, len(ids))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(c) for c in ("doc_id", "copy", "start", "n_tokens")] + [pa.array(ids, pa.binary())],
                        names=["doc_id", "copy", "start", "n_tokens", "ids"],
                    )
                    first, ids, held = i + 1, [], 0
        if file:
            file.close()

    return read


def read_documents(keys: DataFrame, folder: str) -> DataFrame:
    """The ids of the documents named in ``keys``, read from a store.

    ``keys`` are rows (all or some) of what :func:`write_store` returned. Every
    key is found through the index in constant time; unknown keys give no row.
    Returns ``doc_id``, ``copy``, ``start``, ``n_tokens`` and ``ids``, as
    little-endian unsigned 32-bit integers.
    """
    places = keys.select("part", "doc_id", "copy", "start").groupBy("part")
    found = places.applyInArrow(_locate(folder), "doc_id long, copy long, start long, shard long, offset long, n_tokens long")
    by_file = found.repartitionByRange("shard", "offset").sortWithinPartitions("shard", "offset")
    return by_file.mapInArrow(_read_ids(folder), "doc_id long, copy long, start long, n_tokens long, ids binary")
