"""Token ids as flat binary files that training jobs can memory-map.

A folder holds, for every range of document ids, three little-endian files: ``.tokens``
(16-bit ids if the vocabulary allows, else 32-bit, one document after another), ``.offsets``
(64-bit, where each document begins and the last one ends) and ``.docs`` (64-bit document
ids). ``manifest`` lists the files in id order with the number of tokens before each, the
prefix sum of the sizes.

Every attempt of a task writes files of its own, and only those whose task succeeded are
listed, so retries and lost executors leave unlisted files behind but never a wrong listing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.bpe import read_config
from shopflow.llm.flat import slices
from shopflow.llm.token_cache import TokenCache
from shopflow.sources.storage import new_folder
from shopflow.sources.tables import read_table

#: stands for a missing document id in ``.docs``
NO_ID = np.iinfo(np.int64).min
WORDS_AT_ONCE = 1000
MANIFEST = "file string, first_id bigint, n_docs bigint, n_tokens bigint, width int"

_caches: dict[str, TokenCache] = {}


def _library_cache(config: str) -> TokenCache:
    """Words of this worker encoded by the tokenizers library, kept between tasks."""
    if config not in _caches:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(config)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        specials = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items() if t.special}
        between, mark = next(iter(specials.items()), (None, None))

        def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            """Many words at once, with a special token between them that tells their ids apart."""
            alone = [i for i, w in enumerate(words) if between is None or any(s in w for s in specials)]
            single = dict(zip(alone, tokenizer.encode_batch([words[i] for i in alone], add_special_tokens=False)))
            parts = [w if i not in single else "" for i, w in enumerate(words)]
            joined = [between.join([*parts[i:i + WORDS_AT_ONCE], ""]) for i in range(0, len(parts), WORDS_AT_ONCE)] if between else []
            ids = np.concatenate([np.zeros(0, np.int64), *(e.ids for e in tokenizer.encode_batch(joined, add_special_tokens=False))]).astype(np.int64)
            ends = np.flatnonzero(ids == mark) if between else np.zeros(len(words), np.int64)
            sizes = np.diff(ends, prepend=-1) - 1 if between else np.zeros(len(words), np.int64)
            ids = ids[ids != mark] if between else ids
            if not single:
                return ids, sizes
            groups = np.split(ids, np.cumsum(sizes)[:-1])
            for i, encoding in single.items():
                groups[i] = np.array(encoding.ids, np.int64)
            return np.concatenate(groups), np.array([len(g) for g in groups])

        _caches[config] = TokenCache(encode)
    return _caches[config]


def _open(path: str):
    """A reader for ``path``: memory-mapped where the file is on this machine's file systems."""
    store, name = fs.FileSystem.from_uri(path)
    return pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)


def write_tokens(docs: DataFrame, folder: str, config: str, end_id: int | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode every whole text with the tokenizers library and write the ids in ascending order of ``id_col``.

    ``folder`` is a new folder that all executors reach. ``end_id`` is appended to every
    document. Null and empty texts have no other ids; rows without an id come first.
    """
    spark = docs.sparkSession
    width = 2 if max(_vocabulary_size(config) - 1, end_id or 0) < 1 << 16 else 4
    broadcast = spark.sparkContext.broadcast(config)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _library_cache(broadcast.value)
        name = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        store, path = fs.FileSystem.from_uri(name)
        store.create_dir(path.rsplit("/", 1)[0])
        first_id, n_docs, n_tokens = None, 0, 0
        with (store.open_output_stream(f"{path}.tokens") as tokens, store.open_output_stream(f"{path}.offsets") as places,
              store.open_output_stream(f"{path}.docs") as keys):
            places.write(np.zeros(1, "<i8").tobytes())
            for batch in slices(batches):
                ids, offsets = cache.encode(batch.column("text"))
                if end_id is not None:
                    ids = np.insert(ids, offsets[1:], end_id)
                    offsets = offsets + np.arange(len(offsets))
                tokens.write(ids.astype(f"<u{width}").tobytes())
                places.write((offsets[1:] + n_tokens).astype("<i8").tobytes())
                own = batch.column("id").fill_null(NO_ID).to_numpy()
                keys.write(own.astype("<i8").tobytes())
                first_id = int(own[0]) if first_id is None else first_id
                n_docs, n_tokens = n_docs + len(own), n_tokens + len(ids)
        if n_docs:
            yield pa.RecordBatch.from_pylist([{"file": name, "first_id": first_id, "n_docs": n_docs, "n_tokens": n_tokens, "width": width}],
                                             pa.schema([("file", pa.string()), ("first_id", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int32())]))

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    files = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, MANIFEST)
    # one row for each file: the bases need no more than these counts
    listed, base = [], 0
    for row in sorted(files.collect(), key=lambda r: r.first_id):
        listed.append((*row, base))
        base += row.n_tokens
    spark.createDataFrame(listed, f"{MANIFEST}, base bigint").coalesce(1).write.parquet(f"{folder}/manifest")


def _vocabulary_size(config: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(config).get_vocab_size(with_added_tokens=True)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token folder: doc_id, ``start`` (tokens of all documents before), ``n_tokens`` and ``tokens``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers, whatever their width in the files.
    """
    files = spark.read.parquet(f"{folder}/manifest").orderBy("base").collect()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i in (i for batch in batches for i in batch.column(0).to_pylist()):
            file = files[i]
            with _open(f"{file.file}.tokens") as tokens, _open(f"{file.file}.offsets") as places, _open(f"{file.file}.docs") as keys:
                at = 0
                while at < file.n_docs:
                    offsets = np.frombuffer(places.read_at(8 * 1025, 8 * at), "<i8")
                    ids = np.frombuffer(keys.read_at(8 * (len(offsets) - 1), 8 * at), "<i8")
                    # as many documents as fit a few megabytes, one at least
                    n = max(1, int(np.searchsorted(offsets, offsets[0] + (1 << 20), "right")) - 1)
                    offsets, ids = offsets[:n + 1], ids[:n]
                    flat = tokens.read_at(int(offsets[-1] - offsets[0]) * file.width, int(offsets[0]) * file.width)
                    flat = np.frombuffer(flat, f"<u{file.width}").astype("<u4")
                    binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [
                        None, pa.py_buffer(4 * (offsets - offsets[0])), pa.py_buffer(flat)]).cast(pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, mask=ids == NO_ID), pa.array(offsets[:-1] + file.base), pa.array(np.diff(offsets)), binary],
                        ["doc_id", "start", "n_tokens", "tokens"])
                    at += n

    return spark.range(0, len(files), 1, max(1, len(files))).mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, tokens binary")


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, each ended by id 1, and report what the files hold."""
    folder = new_folder(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), folder, read_config(), end_id=1)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
