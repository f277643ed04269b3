"""Store token ids in raw binary shards, indexed by a minimal perfect hash on document id.

Directory layout::

    shard-00000-*.ids    raw little-endian token ids, sorted by doc_id
    index-00000-*.mph    one index partition: its pilots, then an ``INDEX_ENTRY_DTYPE`` per slot
    documents/           the stored doc_ids, as Parquet
    store.json           manifest with the token id dtype and committed files; written last

A document's fingerprint is the XXH64 hash of its id. It determines the index partition and is
stored in the index entry for membership checks. XXH64 is bijective on eight-byte inputs, so there
are no false positives. A lookup takes three reads at any store size: pilot, entry and token ids.

Each task attempt writes to a unique file name, and the manifest lists only the attempts that Spark
accepted, so executor loss and speculative execution cannot corrupt a store.
"""

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain, pairwise
from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    BATCH_BYTES,
    to_binary_array,
    sizes_to_offsets,
    run_start_mask,
    iter_text_batches,
)
from shelfcast.llm.documents import select_id_and_text
from shelfcast.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from shelfcast.llm.tokenizer import ENCODE_BATCH_BYTES, Vocabulary
from shelfcast.sources.files import full_uri, make_folder, write_text
from shelfcast.sources.scratch import write_and_read

INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<u4"), ("n_tokens", "<u4"), ("offset", "<u8")]
)
LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"
KEYS_PER_PART = 2**20
# Must match the seed of Spark's xxhash64 function.
XXH64_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """A committed store: file name and start offset per shard, name and size per index partition."""

    uri: str
    id_type: str
    shard_files: list[str | None]
    shard_starts: list[int]
    part_files: list[str | None]
    part_sizes: list[int]

    @classmethod
    def open(cls, path: str) -> "TokenStore":
        """Open a store by its URI or absolute path. This and ``get`` need no Spark session."""
        uri = Path(path).as_uri() if path.startswith("/") else path
        with _open_input_file(f"{uri}/store.json") as file:
            return cls(**json.loads(file.read()) | {"uri": uri})

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids in constant time, or ``None`` if it is not stored."""
        key = np.array([doc_id], "<i8").tobytes()
        fingerprints = np.array(
            [xxhash.xxh64_intdigest(key, XXH64_SEED)], np.uint64
        ).view(np.int64)
        partition_id = fingerprints[0] % len(self.part_files)
        if not (size := self.part_sizes[partition_id]):
            return None
        with _open_input_file(f"{self.uri}/{self.part_files[partition_id]}") as index:
            pilot = _read(index, PILOT_DTYPE, compute_buckets(fingerprints, size)[0], 1)
            slot = compute_slots(fingerprints, pilot, size)[0]
            (entry,) = _read(
                index,
                INDEX_ENTRY_DTYPE,
                slot,
                1,
                skip=bucket_count(size) * PILOT_DTYPE.itemsize,
            )
        if entry["fingerprint"] != fingerprints[0]:
            return None
        with _open_input_file(
            f"{self.uri}/{self.shard_files[entry['shard']]}"
        ) as shard:
            return _read(shard, self.id_type, entry["offset"], entry["n_tokens"])

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all stored documents, with the same schema as ``fetch``."""
        doc_ids_df = spark.read.schema("doc_id long").parquet(
            f"{unquote(self.uri)}/documents"
        )
        return self.fetch(doc_ids_df)

    def fetch(self, doc_ids_df: DataFrame) -> DataFrame:
        """Read one row for each distinct id in ``doc_ids_df`` that exists in the store.

        The columns are ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``
        and the packed ``ids``. Only keys and locations are shuffled, never the token ids.
        """
        keys_df = doc_ids_df.select(F.col("doc_id").cast("long")).dropna().distinct()
        return (
            _partition_by_fingerprint(keys_df, len(self.part_files))
            .mapInArrow(self._locate, LOCATION_SCHEMA)
            .repartitionById(len(self.shard_files), F.col("shard").cast("int"))
            .sortWithinPartitions("offset")
            .mapInArrow(
                self._load, "doc_id long, start long, n_tokens long, ids binary"
            )
        )

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        if (
            not (size := self.part_sizes[partition_id])
            or (first_batch := next(batches, None)) is None
        ):
            return
        with _open_input_file(f"{self.uri}/{self.part_files[partition_id]}") as index:
            pilots = _read(index, PILOT_DTYPE, 0, bucket_count(size))
            entries = _read(index, INDEX_ENTRY_DTYPE, 0, size, skip=pilots.nbytes)
        for batch in chain([first_batch], batches):
            fingerprints = batch["fingerprint"].to_numpy()
            candidates = entries[
                compute_slots(
                    fingerprints, pilots[compute_buckets(fingerprints, size)], size
                )
            ]
            columns = {
                name: candidates[name].astype(np.int64)
                for name in ("shard", "offset", "n_tokens")
            }
            locations = pa.record_batch({"doc_id": batch["doc_id"], **columns})
            yield locations.filter(candidates["fingerprint"] == fingerprints)

    def _load(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Load token ids, coalescing contiguous documents into reads of about ``BATCH_BYTES`` ids."""
        shard_id = TaskContext.get().partitionId()
        for batch in batches:
            offsets = batch["offset"].to_numpy()
            sizes = batch["n_tokens"].to_numpy()
            is_read_start = run_start_mask(
                offsets - sizes_to_offsets(sizes)[:-1]
            ) | run_start_mask(offsets // BATCH_BYTES)
            with _open_input_file(f"{self.uri}/{self.shard_files[shard_id]}") as shard:
                for start, end in pairwise(
                    [*np.flatnonzero(is_read_start), len(batch)]
                ):
                    doc_offsets = sizes_to_offsets(sizes[start:end])
                    ids = _read(shard, self.id_type, offsets[start], doc_offsets[-1])
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][start:end],
                            "start": self.shard_starts[shard_id] + offsets[start:end],
                            "n_tokens": sizes[start:end],
                            "ids": to_binary_array(ids, doc_offsets),
                        }
                    )


def write_token_store(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    eos_id: int,
    keys_per_part: int = KEYS_PER_PART,
) -> TokenStore:
    """Tokenize each full text, append ``eos_id``, and write the result as a new store.

    ``path`` must not exist yet and must be accessible to executors through PyArrow. There is one
    shard per shuffle partition. A null or empty text is stored as just ``eos_id``. Rows with a
    null id are dropped; duplicate ids keep the text that sorts first.
    """
    spark = docs.sparkSession
    make_folder(spark, path)
    uri = full_uri(spark, path)
    locations_df = write_and_read(
        _write_shards(docs, uri, vocabulary, eos_id), f"{path}/documents"
    )

    shard_stats = (
        locations_df.groupBy("shard", "file")
        .agg(F.sum("n_tokens"), F.count("*"))
        .collect()
    )
    shard_files, shard_sizes = _list_files_by_number([row[:3] for row in shard_stats])
    n_partitions = max(
        len(shard_files), math.ceil(sum(row[3] for row in shard_stats) / keys_per_part)
    )
    index_files = _write_index(locations_df.drop("file"), uri, n_partitions).collect()

    shard_starts = sizes_to_offsets(shard_sizes)[:-1].tolist()
    store = TokenStore(
        uri,
        vocabulary.id_type,
        shard_files,
        shard_starts,
        *_list_files_by_number(index_files, n_partitions),
    )
    write_text(spark, f"{path}/store.json", json.dumps(asdict(store)))
    return store


def _write_shards(
    docs: DataFrame, store_uri: str, vocabulary: Vocabulary, eos_id: int
) -> DataFrame:
    get_encoder = vocabulary.on_workers(docs.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id, file_name = _make_task_file_name("shard", "ids")
        tokens_written, last_doc_id = 0, None
        with _open_output_stream(f"{store_uri}/{file_name}") as shard:
            for batch in iter_text_batches(
                chain([first_batch], batches), ENCODE_BATCH_BYTES
            ):
                doc_ids = batch["doc_id"].to_numpy()
                is_new_doc = run_start_mask(doc_ids)
                is_new_doc[0], last_doc_id = doc_ids[0] != last_doc_id, doc_ids[-1]
                ids, doc_offsets = get_encoder().encode(
                    batch["text"].filter(is_new_doc), eos_id
                )
                shard.write(ids)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[is_new_doc],
                        "shard": np.full(is_new_doc.sum(), shard_id),
                        "offset": tokens_written + doc_offsets[:-1],
                        "n_tokens": np.diff(doc_offsets),
                        "file": pa.repeat(file_name, is_new_doc.sum()),
                    }
                )
                tokens_written += len(ids)

    valid_df = select_id_and_text(docs).filter(F.isnotnull("doc_id"))
    sorted_df = valid_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    return sorted_df.mapInArrow(write_partition, f"{LOCATION_SCHEMA}, file string")


def _write_index(
    locations_df: DataFrame, store_uri: str, n_partitions: int
) -> DataFrame:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (all_batches := list(batches)):
            return
        table = pa.Table.from_batches(all_batches)
        fingerprints = table["fingerprint"].to_numpy()
        size = len(table)
        pilots = find_pilots(fingerprints)
        slots = compute_slots(
            fingerprints, pilots[compute_buckets(fingerprints, size)], size
        )
        entries = np.empty(size, INDEX_ENTRY_DTYPE)
        for column in INDEX_ENTRY_DTYPE.names:
            entries[column][slots] = table[column].to_numpy()
        partition_id, file_name = _make_task_file_name("index", "mph")
        with _open_output_stream(f"{store_uri}/{file_name}") as index:
            index.write(pilots.tobytes() + entries.tobytes())
        yield pa.record_batch(
            {"part": [partition_id], "file": [file_name], "size": [size]}
        )

    return _partition_by_fingerprint(locations_df, n_partitions).mapInArrow(
        write_partition, "part long, file string, size long"
    )


def _partition_by_fingerprint(df: DataFrame, n_partitions: int) -> DataFrame:
    """Add a ``fingerprint`` column and repartition so Spark partitions match index partitions."""
    partition_id = F.pmod("fingerprint", F.lit(n_partitions)).cast("int")
    return df.withColumn("fingerprint", F.xxhash64("doc_id")).repartitionById(
        n_partitions, partition_id
    )


def _list_files_by_number(
    files: list[tuple], min_length: int = 1
) -> tuple[list[str | None], list[int]]:
    """Return file names and sizes indexed by partition id. Empty partitions have no file."""
    length = max([min_length, *(partition_id + 1 for partition_id, _, _ in files)])
    names, sizes = [None] * length, [0] * length
    for partition_id, name, size in files:
        names[partition_id], sizes[partition_id] = name, size
    return names, sizes


def _make_task_file_name(prefix: str, extension: str) -> tuple[int, str]:
    partition_id = TaskContext.get().partitionId()
    return (
        partition_id,
        f"{prefix}-{partition_id:05d}-{uuid.uuid4().hex[:12]}.{extension}",
    )


def _open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def _open_output_stream(uri: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_output_stream(path)


def _read(
    file: pa.NativeFile, dtype, start: int, count: int, skip: int = 0
) -> np.ndarray:
    itemsize = np.dtype(dtype).itemsize
    return np.frombuffer(
        file.read_at(int(count) * itemsize, skip + int(start) * itemsize), dtype, count
    )
