"""Near-duplicate detection with HyperMinHash: LSH banding, Jaccard estimation, verification, connected components."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from innmart.llm.arrays import to_list_array, slice_by_text_size, utf8_bytes
from innmart.llm.buckets import (
    should_compare,
    link_candidates,
    get_paired_nodes,
    generate_pivot_pairs,
    join_pair_nodes,
)
from innmart.llm.corpus import (
    DOCUMENT_KEY,
    text_hash,
    select_text_columns,
    with_result_columns,
    drop_matched_documents,
)
from innmart.llm.hyperminhash import (
    NUM_BUCKETS,
    band_keys,
    estimate_jaccard,
    sketch_sets,
)
from innmart.llm.union_find import find
from innmart.llm.words import shingle_hashes, shingles_of, split_words
from innmart.operators.lookup import lookup_join, split_by_bloom_filter
from innmart.operators.sizes import hint_shuffle_join
from innmart.sources.scratch import Workspace, materialize

Batches = Iterator[pa.RecordBatch]
Counts = int | np.ndarray
PAIRS_SCHEMA = "a long, b long"


@dataclass(frozen=True)
class DocumentSimilarity:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A candidate pair is verified unless its Jaccard estimate is more than `deviations` standard deviations below the
    threshold. With the defaults, banding and estimation together miss about 1 in 100,000 pairs right at the threshold.
    """

    shingle_words: int = 5
    percent: int = 75
    band_rows: int = 5
    deviations: float = 4.5


def find_near_duplicate_groups(
    docs: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the minimum id in its connected component) and `kept` per row.

    Each document is represented by its set of word shingles, with A-Z lower-cased. A text shorter than one shingle
    produces a single shingle. Documents are linked when the Jaccard similarity of their sets meets the threshold.
    Texts are not truncated. A null, empty or blank text has an empty set and no links. Duplicate rows get the same
    result. A row with a null id is linked like any other, but is kept only if every id in its component is null.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    return _compute_duplicate_groups(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as `kept`, with all their columns."""
    return drop_matched_documents(
        docs,
        materialize(
            _compute_duplicate_groups(docs, similarity)
            .where("NOT kept")
            .select(*DOCUMENT_KEY)
        ),
    )


def _compute_duplicate_groups(
    docs: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    """Assign each row to a component, collapsing exact duplicates (by SHA-256) into one node before LSH banding."""
    texts = select_text_columns(
        docs, text_hash(), unhex(sha2("text", 256)).alias("digest")
    )
    schema = (
        "doc_id long, text_hash long, digest binary, n_shingles long, sketch binary"
    )
    with Workspace(docs.sparkSession) as work:
        sketched_docs = work.save(
            texts.mapInArrow(partial(_sketch_batches, similarity=similarity), schema)
        )
        nodes = work.save(_build_lsh_nodes(sketched_docs, similarity))
        pairs = generate_pivot_pairs(nodes, work)
        candidate_nodes = work.save(
            nodes.drop("buckets").join(
                hint_shuffle_join(get_paired_nodes(pairs)), "node", "left_semi"
            )
        )
        forest = _build_components(
            pairs,
            candidate_nodes,
            work.save(_fetch_candidate_texts(texts, candidate_nodes)),
            similarity,
            work,
        )
        node_roots = work.save(
            find(
                candidate_nodes.select("node", "digest", "doc_id"),
                forest,
                "node",
                "root",
            )
        )
        canonical_ids = work.save(
            node_roots.groupBy("root").agg(F.min("doc_id").alias("leader"))
        )
        near_duplicates = lookup_join(node_roots, canonical_ids, ["root"]).select(
            "digest", "leader"
        )
        exact_duplicates = nodes.where("copies > 1").select(
            "digest", col("doc_id").alias("leader")
        )
        canonical_by_digest = work.save(
            near_duplicates.unionByName(exact_duplicates)
            .groupBy("digest")
            .agg(F.min("leader").alias("leader"))
        )
        component_id = coalesce("leader", "doc_id")
        return materialize(
            lookup_join(sketched_docs, canonical_by_digest, ["digest"]).select(
                *DOCUMENT_KEY,
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def _build_components(
    pairs: DataFrame,
    candidate_nodes: DataFrame,
    node_texts: DataFrame,
    similarity: DocumentSimilarity,
    work: Workspace,
) -> DataFrame:
    sketches = candidate_nodes.select("node", "n_shingles", "sketch")

    def enrich_nodes(nodes: DataFrame) -> DataFrame:
        sketched_nodes = lookup_join(nodes, sketches, ["node"], "inner")
        return lookup_join(
            sketched_nodes, node_texts, ["node"], "inner", sample_from=nodes
        )

    def compare_tiles(tiles: DataFrame) -> DataFrame:
        return tiles.mapInArrow(
            partial(_compare_tiles, similarity=similarity), PAIRS_SCHEMA
        )

    candidate_pairs = work.save(
        join_pair_nodes(pairs, sketches).mapInArrow(
            partial(_prefilter_pairs, similarity=similarity), PAIRS_SCHEMA
        )
    )
    links = work.save(
        join_pair_nodes(candidate_pairs, node_texts).mapInArrow(
            partial(_verify_pairs, similarity=similarity), PAIRS_SCHEMA
        )
    )
    return link_candidates(pairs, links, enrich_nodes, compare_tiles, work)


def _sketch_batches(batches: Batches, similarity: DocumentSimilarity) -> Batches:
    for batch in slice_by_text_size(batches):
        registers, sizes = sketch_sets(
            *shingle_hashes(split_words(batch["text"]), similarity.shingle_words)
        )
        sketches = pa.array([row.tobytes() for row in registers], pa.binary())
        yield batch.drop_columns("text").append_column(
            "n_shingles", pa.array(sizes)
        ).append_column("sketch", sketches)


def _decode_registers(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(
        -1, NUM_BUCKETS
    )


def _build_lsh_nodes(rows: DataFrame, similarity: DocumentSimilarity) -> DataFrame:
    """Return one row per distinct non-blank text: its `node` id, first document, `copies`, sketch and LSH `buckets`."""

    @arrow_udf("array<long>")
    def compute_buckets(sketches: pa.Array) -> pa.Array:
        keys = band_keys(_decode_registers(sketches), similarity.band_rows)
        return to_list_array(np.full(len(keys), keys.shape[1]), keys.ravel())

    first_doc = F.min(
        struct(
            col("doc_id").isNull().alias("nameless"),
            *DOCUMENT_KEY,
            "n_shingles",
            "sketch",
        )
    )
    distinct_texts = (
        rows.where("n_shingles > 0")
        .groupBy("digest")
        .agg(first_doc.alias("first"), count("*").alias("copies"))
    )
    nodes = distinct_texts.select(
        monotonically_increasing_id().alias("node"), "digest", "copies", "first.*"
    )
    return nodes.drop("nameless").withColumn("buckets", compute_buckets("sketch"))


def _fetch_candidate_texts(texts: DataFrame, candidate_nodes: DataFrame) -> DataFrame:
    """Fetch each candidate `node`'s `text` from its first document. A Bloom filter drops most others pre-shuffle."""
    join_key = {name: col(name) for name in DOCUMENT_KEY}
    prefiltered_texts, _ = split_by_bloom_filter(texts, candidate_nodes, "doc_id")
    node_texts = with_result_columns(
        prefiltered_texts,
        candidate_nodes.select("node", *join_key),
        lambda found: {"node": found.node},
        join_key,
    )
    return (
        node_texts.where("node IS NOT NULL")
        .select("node", "text")
        .dropDuplicates(["node"])
    )


def _is_candidate_pair(
    similarity: DocumentSimilarity, *sketch_pairs: np.ndarray
) -> np.ndarray:
    estimate, n_filled = estimate_jaccard(*sketch_pairs)
    threshold = similarity.percent / 100
    return (
        estimate
        >= threshold
        - similarity.deviations * np.sqrt(threshold * (1 - threshold) / n_filled)
        - 1 / NUM_BUCKETS
    )


def _prefilter_pairs(batches: Batches, similarity: DocumentSimilarity) -> Batches:
    for batch in batches:
        registers = [_decode_registers(batch[f"sketch_{side}"]) for side in "ab"]
        sizes = [batch[f"n_shingles_{side}"].to_numpy() for side in "ab"]
        yield batch.select(["a", "b"]).filter(
            _is_candidate_pair(similarity, *registers, *sizes)
        )


def _shingle_set(text: bytes, similarity: DocumentSimilarity) -> set:
    return set(shingles_of(text, similarity.shingle_words))


def _meets_threshold(
    intersection_size: Counts, total_size: Counts, similarity: DocumentSimilarity
) -> bool | np.ndarray:
    return 100 * intersection_size >= similarity.percent * (
        total_size - intersection_size
    )


def _is_near_duplicate(
    shingles_a: set, shingles_b: set, similarity: DocumentSimilarity
) -> bool:
    return _meets_threshold(
        len(shingles_a & shingles_b), len(shingles_a) + len(shingles_b), similarity
    )


def _verify_pairs(batches: Batches, similarity: DocumentSimilarity) -> Batches:
    for batch in batches:
        shingle_sets = [
            (
                _shingle_set(text, similarity)
                for text in utf8_bytes(batch[f"text_{side}"])
            )
            for side in "ab"
        ]
        is_duplicate = [
            _is_near_duplicate(shingles_a, shingles_b, similarity)
            for shingles_a, shingles_b in zip(*shingle_sets)
        ]
        yield batch.select(["a", "b"]).filter(pa.array(is_duplicate, pa.bool_()))


def _overlap_upper_bound(
    texts: pa.Array, a: np.ndarray, b: np.ndarray, similarity: DocumentSimilarity
) -> np.ndarray:
    """For each pair of indices into `texts`, count the shingles of `b`, duplicates included, whose hash occurs in `a`.

    Equal shingles have equal hashes, so this is an upper bound on the intersection size. Each text is hashed once
    for all its pairs.
    """
    text_indices = np.union1d(a, b)
    slices = slice_by_text_size([pa.record_batch([texts.take(text_indices)], ["text"])])
    hashes, counts = zip(
        *(
            shingle_hashes(split_words(batch["text"]), similarity.shingle_words)
            for batch in slices
        )
    )
    encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
    codes_by_text = dict(
        zip(
            text_indices,
            np.split(encoded.indices.to_numpy(), np.cumsum(np.concatenate(counts))),
        )
    )
    overlaps = np.zeros(len(a), np.int64)
    for index_a in np.unique(a):
        in_a = np.zeros(len(encoded.dictionary), bool)
        in_a[codes_by_text[index_a]] = True
        overlaps[a == index_a] = [
            np.count_nonzero(in_a.take(codes_by_text[index_b]))
            for index_b in b[a == index_a]
        ]
    return overlaps


def _compare_tiles(batches: Batches, similarity: DocumentSimilarity) -> Batches:
    for batch in batches:
        for strays, members in zip(batch["strays"], batch["members"]):
            if links := _find_tile_links(strays.values, members.values, similarity):
                yield pa.record_batch(list(map(list, zip(*links))), ["a", "b"])


def _find_tile_links(
    strays: pa.StructArray, members: pa.StructArray, similarity: DocumentSimilarity
) -> set:
    """Find links between a tile's components: filter by estimate and overlap bound, then confirm once per root pair."""
    tile = pa.concat_arrays([strays, members])
    nodes = {
        name: np.asarray(tile.field(name)) for name in ("node", "root", "is_stray")
    }
    sizes = np.asarray(tile.field("n_shingles"))
    registers = _decode_registers(tile.field("sketch"))
    texts = tile.field("text")
    row_nodes = {name: values[: len(strays), None] for name, values in nodes.items()}
    a, b = np.nonzero(
        should_compare(
            row_nodes, {name: values[len(strays) :] for name, values in nodes.items()}
        )
    )
    b = b + len(strays)
    is_candidate = _is_candidate_pair(
        similarity, registers[a], registers[b], sizes[a], sizes[b]
    )
    if not is_candidate.any():
        return set()
    a, b = a[is_candidate], b[is_candidate]
    passes_bound = _meets_threshold(
        _overlap_upper_bound(texts, a, b, similarity), sizes[a] + sizes[b], similarity
    )
    get_shingle_set = cache(partial(_shingle_set, similarity=similarity))
    links = set()
    for pair in zip(a[passes_bound], b[passes_bound]):
        roots = tuple(nodes["root"][index] for index in pair)
        if roots not in links and _is_near_duplicate(
            *(get_shingle_set(texts[index].as_py().encode()) for index in pair),
            similarity,
        ):
            links.add(roots)
    return links
