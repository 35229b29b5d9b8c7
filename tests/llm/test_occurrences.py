import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from innmart.llm.occurrences import (
    MATCH_FIELDS,
    bucket_by_key,
    map_documents,
    build_records,
    find_repeated_occurrences,
)
from tests.compare import collect_row_counts


def make_bucketed_occurrences(spark, keys_by_doc: dict[int, list[int]], n_buckets: int):
    """Build bucketed occurrences from each document's keys. A negative key marks its occurrence as `covered`."""

    def extract_occurrences(batch: pa.RecordBatch) -> np.ndarray:
        rows = batch.to_pylist()
        occurrences = [
            (int(word), row["doc_id"], pos)
            for row in rows
            for pos, word in enumerate(row["text"].split())
        ]
        keys, doc_ids, positions = np.array(occurrences, np.int64).reshape(-1, 3).T
        return build_records(
            MATCH_FIELDS, key=abs(keys), doc_id=doc_ids, at=positions, covered=keys < 0
        )

    rows = [
        (doc_id, " ".join(map(str, doc_keys)))
        for doc_id, doc_keys in keys_by_doc.items()
    ]
    return bucket_by_key(
        spark.createDataFrame(rows, "doc_id long, text string"),
        extract_occurrences,
        n_buckets,
    )


def test_emits_each_repeated_occurrence_once_with_first_occurrence_of_its_key(spark):
    rng = random.Random(0)
    occurrences_by_key = defaultdict(list)
    keys_by_doc = {
        doc_id: [
            rng.choice((1, 1, -1)) * rng.randint(1, rng.choice((3, 100, 3000)))
            for _ in range(rng.randrange(30))
        ]
        for doc_id in rng.sample(range(-500, 500), 300)
    }
    keys_by_doc[1 << 40] = [5000, 5000, 5001, -5001, -5001]
    for doc_id, doc_keys in sorted(keys_by_doc.items()):
        for pos, key in enumerate(doc_keys):
            occurrences_by_key[abs(key)].append((doc_id, pos))
    expected = Counter(
        (
            doc_id,
            pos,
            *occurrences[0],
            len(occurrences) > 2 or occurrences[0][0] == occurrences[1][0],
        )
        for occurrences in occurrences_by_key.values()
        for doc_id, pos in occurrences
        if len(occurrences) > 1
        and (keys_by_doc[doc_id][pos] > 0 or (doc_id, pos) == occurrences[0])
    )
    schema = "doc_id long, at int, source_doc_id long, source_at int, crowded boolean"

    def to_record_batch(records: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {name: records[name].copy() for name in schema.split()[::2]}
        )

    assert (
        collect_row_counts(
            map_documents(
                find_repeated_occurrences(
                    make_bucketed_occurrences(spark, keys_by_doc, 16), MATCH_FIELDS
                ),
                MATCH_FIELDS,
                to_record_batch,
                schema,
            )
        )
        == expected
    )


def test_hot_key_does_not_skew_buckets(spark):
    grouped = make_bucketed_occurrences(
        spark, {doc_id: [7] * 100 for doc_id in range(200)}, 16
    ).groupBy("bucket")
    bucket_sizes = [size for _, size in grouped.sum("n_records").collect()]
    assert sum(bucket_sizes) == 20_000 and max(bucket_sizes) < 1.1 * 20_000 / 16
