"""Find duplicate keys and their first occurrences, scaling to one occurrence per word of a corpus.

The overhead of one Spark row per occurrence would far exceed the work done on it. Occurrences are therefore stored as
numpy records, and all records sent from one task to one bucket are packed into a single row. They are shuffled by key,
then the duplicates are shuffled back to their `origin`, a bounded group of whole documents. Each record is shuffled
once in each direction, regardless of how many share its key.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from innmart.llm.arrays import run_starts, mix64, slice_by_text_size, rebatch_by_key

Batches = Iterator[pa.RecordBatch]
RecordArrays = Iterator[np.ndarray]
PACKED_SCHEMA = "bucket long, n_records long, records binary"
OCCURRENCE_FIELDS = [
    ("key", "<i8"),
    ("doc_id", "<i8"),
    ("at", "<i4"),
    ("origin", "<i8"),
]
OCCURRENCE_FIELDS += [(flag, "?") for flag in ("later", "crowded", "covered", "spread")]
# A `source_x` field is populated with `x` from the key's first occurrence.
SOURCE_PREFIX = "source_"
MATCH_FIELDS = [*OCCURRENCE_FIELDS, ("source_doc_id", "<i8"), ("source_at", "<i4")]
# Each bucket holds the occurrences from at most this many bytes of text.
BUCKET_TEXT_BYTES, MIN_BUCKETS = 4 << 20, 256
# Number of records a task buffers before partitioning them into buckets.
RECORDS_PER_BATCH = 1 << 18


def estimate_num_buckets(texts: DataFrame) -> int:
    """Estimate the number of buckets needed to bound each bucket's size, based on the total bytes in `text`."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(text_bytes // BUCKET_TEXT_BYTES + 1, MIN_BUCKETS)


def build_records(fields: list[tuple], **columns: np.ndarray) -> np.ndarray:
    """Build a structured array from `key`, `doc_id`, position `at` and any extra columns. Other `fields` are zero."""
    records = np.zeros(len(columns["key"]), fields)
    for name, values in columns.items():
        records[name] = values
    return records


def bucket_by_key(
    texts: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], np.ndarray],
    n_buckets: int,
) -> DataFrame:
    """Extract occurrences from the texts and pack them into buckets for `find_repeated_occurrences`.

    If a key occurs more than twice in an origin, only its first occurrence goes to the key's bucket. The rest are
    flagged `spread` and distributed over all buckets to avoid hot-key skew. Origins depend on row order, so either
    the input or the result must be materialized for task retries to be deterministic.
    """

    def assign_buckets(batches: Batches) -> Batches:
        for records in _rebatch_records(
            map(extract_occurrences, slice_by_text_size(batches))
        ):
            first_indices = _first_occurrence_indices(records)
            indices = np.arange(len(records))
            is_hot_key = np.bincount(first_indices)[first_indices] > 2
            records["origin"], records["crowded"] = records["doc_id"][0], is_hot_key
            records["later"] = records["spread"] = is_spread = is_hot_key & (
                first_indices != indices
            )
            hash_buckets = (mix64(records["key"].astype(np.uint64)) % n_buckets).view(
                np.int64
            )
            yield _pack_records(
                records,
                np.where(is_spread, indices * n_buckets // len(records), hash_buckets),
            )

    return texts.mapInArrow(assign_buckets, PACKED_SCHEMA)


def find_repeated_occurrences(bucketed_df: DataFrame, fields: list[tuple]) -> DataFrame:
    """Return the occurrences whose key appears more than once in the corpus, packed for `map_documents`.

    Every occurrence after a key's first, ordered by id and position, is flagged `later`. A key is flagged `crowded`
    (a hot key) unless it occurs exactly twice, in different documents. Occurrences flagged `covered` are only needed
    if they are the key's first.
    """

    def match_duplicates(records: np.ndarray) -> np.ndarray:
        spread_records = records.compress(records["spread"])
        records = records.compress(~records["spread"])
        first_indices = _first_occurrence_indices(records)
        is_hot_in_origin = records["crowded"].copy()
        is_later = first_indices != np.arange(len(records))
        key_counts = np.bincount(first_indices)
        is_hot_key = key_counts > 2
        is_hot_key[
            first_indices[
                is_hot_in_origin
                | (is_later & (records["doc_id"] == records["doc_id"][first_indices]))
            ]
        ] = True
        records["later"], records["crowded"] = is_later, is_hot_key[first_indices]
        duplicate_indices = np.flatnonzero(
            is_hot_in_origin
            | ((key_counts > 1)[first_indices] & ~(is_later & records["covered"]))
        )
        duplicates = records.take(duplicate_indices)
        for name in _source_field_names(records):
            duplicates[name] = records[name.removeprefix(SOURCE_PREFIX)][
                first_indices[duplicate_indices]
            ]
        return _concat_records([spread_records, duplicates])

    def bucket_duplicates_by_origin(batches: Batches) -> Batches:
        return (
            _pack_records(records, records["origin"])
            for records in _rebatch_records(
                map(match_duplicates, _unpack_records(batches, fields))
            )
        )

    return _partition_by_bucket(bucketed_df).mapInArrow(
        bucket_duplicates_by_origin, PACKED_SCHEMA
    )


def map_documents(
    repeats: DataFrame,
    fields: list[tuple],
    build_rows: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `build_rows` to the output of `find_repeated_occurrences`, in batches of whole documents."""

    def finalize_records(records: np.ndarray) -> np.ndarray:
        if source_fields := _source_field_names(records):
            first_indices = _first_occurrence_indices(records)
            for name in source_fields:
                records[name] = records[name][first_indices]
        return records.compress(~(records["later"] & records["covered"]))

    def map_partition(batches: Batches) -> Batches:
        return map(build_rows, map(finalize_records, _unpack_records(batches, fields)))

    return _partition_by_bucket(repeats).mapInArrow(map_partition, schema)


def _first_occurrence_indices(records: np.ndarray) -> np.ndarray:
    """For each record, return the index of its key's first occurrence, ordered by id and position."""
    key_codes, unique_keys = pd.factorize(np.ascontiguousarray(records["key"]))
    candidates = np.arange(len(records))
    first_indices = np.empty(len(unique_keys), np.int64)
    for name in ("doc_id", "at"):
        values = records[name][candidates].astype(np.int64)
        candidate_codes = key_codes[candidates]
        min_values = np.full(len(unique_keys), np.iinfo(np.int64).max)
        np.minimum.at(min_values, candidate_codes, values)
        candidates = candidates[values == min_values[candidate_codes]]
    first_indices[key_codes[candidates]] = candidates
    return first_indices[key_codes]


def _source_field_names(records: np.ndarray) -> list[str]:
    return [name for name in records.dtype.names if name.startswith(SOURCE_PREFIX)]


def _rebatch_records(chunks: Iterable[np.ndarray]) -> RecordArrays:
    pending, size = [], 0
    for chunk in filter(len, chunks):
        pending.append(chunk)
        if (size := size + len(chunk)) >= RECORDS_PER_BATCH:
            yield _concat_records(pending)
            pending, size = [], 0
    if pending:
        yield _concat_records(pending)


def _concat_records(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes, which is faster than copying field by field."""
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )


def _pack_records(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one row per bucket, transposed into byte planes for better compression.

    Spark sizes tasks by compressed bytes, so compressing here limits how much data it buffers and copies.
    """
    bucket_codes, buckets = pd.factorize(np.ascontiguousarray(bucket_ids))
    order = np.argsort(
        bucket_codes.astype(np.min_scalar_type(len(buckets))), kind="stable"
    )
    record_bytes = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    chunks = np.split(record_bytes, run_starts(bucket_codes[order])[1:])
    packed = pa.array(
        [pa.compress(chunk.T.ravel(), "lz4", asbytes=True) for chunk in chunks],
        pa.binary(),
    )
    return pa.record_batch(
        {"bucket": buckets, "n_records": np.bincount(bucket_codes), "records": packed}
    )


def _unpack_records(batches: Batches, fields: list[tuple]) -> RecordArrays:
    """Deserialize a partition's records into chunks, never splitting a bucket across chunks."""

    def unpack(packed: bytes, n_records: int) -> np.ndarray:
        planes = np.frombuffer(
            pa.decompress(
                packed, n_records * record_dtype.itemsize, "lz4", asbytes=True
            ),
            np.uint8,
        )
        return planes.reshape(-1, n_records).T.ravel()

    record_dtype = np.dtype(fields)
    for batch in rebatch_by_key(
        slice_by_text_size(batches, column="records"), "bucket"
    ):
        chunks = map(
            unpack, batch["records"].to_pylist(), batch["n_records"].to_pylist()
        )
        yield np.concatenate(list(chunks)).view(record_dtype)


def _partition_by_bucket(packed_df: DataFrame) -> DataFrame:
    return packed_df.repartition("bucket").sortWithinPartitions("bucket")
