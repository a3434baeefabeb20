"""On-disk storage for token ids, compressed per document with a shared Zstandard dictionary.

Short documents compress poorly on their own. The dictionary supplies the common sequences, so each
document can be stored as an independently readable frame. A store is a directory containing:

- `dictionary.zstd`, trained on the serialized ids of a sample of the documents;
- `shards/*.bin`, frames of little-endian ids, globally sorted by ascending `doc_id`;
- `index`, a Parquet table with each document's file, offset and length;
- `manifest.json`, written last, with the dtype of the ids and the SHA-256 of the dictionary.

Each task attempt writes its own shard file, and the index references only files from attempts that
Spark committed, so failed or retried tasks cannot corrupt the store.
"""

import hashlib
import json
import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from simmerpot.functions.arrays import counts_to_offsets, slice_by_size
from simmerpot.llm.ordering import exclusive_prefix_sum
from simmerpot.llm.rows import hash_sample_filter, text_or_empty
from simmerpot.llm.tokenizing import BatchEncoder
from simmerpot.llm.words import small_batches
from simmerpot.session import small_arrow_batches
from simmerpot.sources.files import (
    join_path,
    qualify_path,
    list_names,
    read_small_file,
    write_small_file,
)
from simmerpot.sources.scratch import Workspace

_DICTIONARY = "dictionary.zstd"
_INDEX = "index"
_MANIFEST = "manifest.json"
_SHARDS = "shards"
_MAX_SMALL_FILE_BYTES = 16 << 20
_TEXT_BYTES_PER_BATCH = 4 << 20
_TOKENS_PER_READ = 1 << 19
_SHARD_INDEX_SCHEMA = "doc_id long, start long, n_tokens long, shard int, file string, offset long, length long"


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    *,
    shard_text_bytes: int = 80 << 20,
    dictionary_bytes: int = 64 << 10,
    sample_documents: int = 1_000,
    sample_chars: int = 2_000,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write a store to a new or empty `folder`.

    The dictionary is trained on a hash-based sample of `sample_documents` documents. Texts longer
    than `sample_chars` contribute an excerpt of that length at a hash-derived offset, so training
    covers all parts of long texts. The dictionary affects the store's size, never its content.

    Null or empty text is stored as just `end_id`. All rows are stored, including duplicates. Null
    `doc_id`s sort first, and ties are broken by a hash of the text. Other columns are ignored.
    Empty input produces a store with no documents.
    """
    spark = docs.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")

    n_rows, total_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    sample_hash = xxhash64("doc_id", "text").alias("draw")
    # Rehash, because the hashes of the sampled documents all have the same remainder.
    offset = pmod(
        xxhash64(sample_hash), greatest(F.length("text") - sample_chars + 1, lit(1))
    )
    excerpt = substring("text", offset.cast("int") + 1, sample_chars)
    excerpts = texts.select(sample_hash, excerpt.alias("text"))
    candidates = excerpts.filter(
        hash_sample_filter(col("draw"), sample_documents, n_rows)
    )
    sample = (
        candidates.orderBy("draw").limit(sample_documents).agg(collect_list("text"))
    )
    train = partial(
        _train_from_sample,
        tokenizer_json=tokenizer_json,
        end_id=end_id,
        size=dictionary_bytes,
    )
    ((id_type, dictionary),) = sample.mapInArrow(
        train, "id_type string, content binary"
    ).collect()
    write_small_file(spark, join_path(folder, _DICTIONARY), dictionary)

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = BatchEncoder(tokenizer_json)
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(dict_data=zstd_dict, write_checksum=True)
        for batch in small_batches(batches, _TEXT_BYTES_PER_BATCH):
            ids = _serialize(encoder, batch["text"], end_id, id_type)
            yield batch["doc_id"], list(map(len, ids)), list(
                map(compressor.compress, ids)
            )

    shard_folder = qualify_path(spark, join_path(folder, _SHARDS))
    n_shards = max(
        math.ceil((total_bytes or 0) / shard_text_bytes),
        spark.sparkContext.defaultParallelism,
    )
    partitioned = texts.repartitionByRange(n_shards, "doc_id", xxhash64("text"))
    shard_index = partitioned.sortWithinPartitions(
        "doc_id", xxhash64("text")
    ).mapInArrow(
        lambda batches: _write_shard(compress_batches(batches), shard_folder),
        _SHARD_INDEX_SCHEMA,
    )
    with small_arrow_batches(spark), Workspace(spark, "shard-index") as workspace:
        _with_global_starts(workspace.store(shard_index)).write.parquet(
            join_path(folder, _INDEX)
        )

    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "shards": n_shards,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
    }
    write_small_file(
        spark, join_path(folder, _MANIFEST), json.dumps(manifest, indent=2).encode()
    )


def read_token_store(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens`, `stored_bytes` and `ids` from a store.

    `start` is the document's global token offset, and `ids` holds its token ids as little-endian
    unsigned 32-bit integers. `where` filters the index, so only the matching frames are read.
    Raises `ValueError` if the dictionary's checksum does not match the manifest.
    """
    manifest = json.loads(
        read_small_file(spark, join_path(folder, _MANIFEST), _MAX_SMALL_FILE_BYTES)
    )
    dictionary = read_small_file(
        spark, join_path(folder, _DICTIONARY), _MAX_SMALL_FILE_BYTES
    )
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(f"the dictionary in {folder} does not match its manifest")

    index = spark.read.schema(_SHARD_INDEX_SCHEMA).parquet(join_path(folder, _INDEX))
    filtered_index = index if where is None else index.filter(where)
    read = partial(
        _read_frames,
        folder=qualify_path(spark, join_path(folder, _SHARDS)),
        dictionary=dictionary,
        id_type=manifest["id_type"],
    )
    return (
        filtered_index.repartitionById(manifest["shards"], "shard")
        .sortWithinPartitions("start")
        .mapInArrow(
            read,
            "doc_id long, start long, n_tokens long, stored_bytes long, ids binary",
        )
    )


def _serialize(
    encoder: BatchEncoder, texts: pa.Array, end_id: int, id_type: str
) -> list:
    ids, offsets = encoder.encode(texts)
    terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
    return [
        terminated_ids[a:b]
        for a, b in pairwise((offsets + np.arange(len(offsets))).tolist())
    ]


def _train_from_sample(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the narrowest id dtype and a dictionary trained on the sample, passed as one row."""
    encoder = BatchEncoder(tokenizer_json)
    id_type = "<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4"
    for batch in batches:
        arrays = _serialize(encoder, batch.column(0).flatten(), end_id, id_type)
        dictionary = _train_dictionary([ids.tobytes() for ids in arrays], size)
        yield pa.record_batch({"id_type": [id_type], "content": [dictionary]})


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples, k=200, d=6).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples. Fall back to using them as a raw content dictionary.
        return b"".join(samples)[-size:].rjust(8, b"\0")


def _write_shard(batches: Iterator[tuple], folder: str) -> Iterator[pa.RecordBatch]:
    """Write frames to a new shard file and yield index entries. `start` is relative to the shard."""
    if (first_batch := next(batches, None)) is None:
        return
    task = TaskContext.get()
    file_name = f"{task.partitionId():06d}-{task.taskAttemptId()}.bin"
    file_system, path = FileSystem.from_uri(folder)
    file_system.create_dir(path)
    start = 0
    with file_system.open_output_stream(join_path(path, file_name)) as shard:
        for doc_ids, token_counts, frames in chain([first_batch], batches):
            lengths = list(map(len, frames))
            entries = {
                "doc_id": doc_ids,
                "start": start + counts_to_offsets(token_counts)[:-1],
                "n_tokens": token_counts,
                "shard": np.full(len(frames), task.partitionId(), np.int32),
                "file": pa.repeat(file_name, len(frames)),
                "offset": shard.tell() + counts_to_offsets(lengths)[:-1],
                "length": lengths,
            }
            shard.write(b"".join(frames))
            start += sum(token_counts)
            yield pa.record_batch(entries)


def _with_global_starts(index: DataFrame) -> DataFrame:
    """Convert `start` to a global token offset. Only one row per shard is sorted and broadcast."""
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    shard_offsets = totals.select(
        "shard", exclusive_prefix_sum("tokens", Window.orderBy("shard")).alias("base")
    )
    joined = index.join(broadcast(shard_offsets), "shard")
    return joined.withColumn("start", col("start") + col("base")).select(index.columns)


def _read_frames(
    batches: Iterator[pa.RecordBatch], folder: str, dictionary: bytes, id_type: str
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(folder)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for run in chain.from_iterable(map(_adjacent_runs, batches)):
        bounds = counts_to_offsets(run["length"].to_numpy()).tolist()
        with file_system.open_input_file(
            join_path(path, run["file"][0].as_py())
        ) as shard:
            frames = shard.read_at(bounds[-1], run["offset"][0].as_py())
        payloads = (decompressor.decompress(frames[a:b]) for a, b in pairwise(bounds))
        id_arrays = [np.frombuffer(payload, id_type) for payload in payloads]
        yield pa.record_batch(
            {
                "doc_id": run["doc_id"],
                "start": run["start"],
                "n_tokens": list(map(len, id_arrays)),
                "stored_bytes": run["length"],
                "ids": [ids.astype("<u4").tobytes() for ids in id_arrays],
            }
        )


def _adjacent_runs(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index entries whose frames are contiguous in one file, so each group takes one read."""
    shard, offset, length = (
        index[name].to_numpy() for name in ("shard", "offset", "length")
    )
    gaps = np.flatnonzero((np.diff(shard) != 0) | (np.diff(offset) != length[:-1])) + 1
    for start, end in pairwise([0, *gaps.tolist(), len(index)]):
        run = index[start:end]
        yield from (
            run[chunk]
            for chunk in slice_by_size(run["n_tokens"].to_numpy(), _TOKENS_PER_READ)
        )
