"""Fuzzy line deduplication with MinHash over character shingles, using only built-in Spark expressions.

Each distinct line is a `node`, identified by its 64-bit hash. Its `owner` is the first document that contains it.
"""

import random
from dataclasses import dataclass
from functools import partial, reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_min,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    encode,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from innmart.llm.buckets import (
    should_compare,
    link_candidates,
    get_paired_nodes,
    generate_pivot_pairs,
    join_pair_nodes,
)
from innmart.llm.corpus import bind, with_result_columns
from innmart.llm.union_find import find
from innmart.operators.sizes import hint_shuffle_join, repartition_small_scan
from innmart.sources.scratch import Workspace, materialize

PADDING_CHARS = " \t\r\f\v"
# In a fixed-width encoding a shingle is a slice at a known offset; slicing the string would rescan the line.
# Signatures use the more compact UTF-16, where an emoji counts as two characters. Exact comparisons use UTF-32.
UTF_16, UTF_32 = ("UTF-16BE", 2), ("UTF-32", 4)
# Number of shingles hashed per exploded row, to amortize the cost of looking up the line's aggregation buffer.
SHINGLES_PER_ROW = 4
# Columns holding the 64-bit words of the parity bitmap of a shingle set difference.
PARITY_COLUMNS = [f"parity_{word}" for word in range(32)]


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and LSH settings. The default bands give 98% recall at the threshold and 99.9% at 0.9.

    The signature length is `bands` times `band_rows` and must be at most 64.
    """

    shingle_chars: int = 8
    percent: int = 80
    bands: int = 8
    band_rows: int = 4


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove every line that is a near-duplicate of an earlier line anywhere in the corpus.

    Text is split on line feeds and lines are trimmed for comparison. Two lines are linked when the Jaccard similarity
    of their character shingles meets the threshold. In each connected component, the first line by `doc_id` and
    position is kept. Lines, and the shingles of a compared pair, are identified by 64-bit hashes.

    All rows and columns are returned, with `text` rewritten and `n_lines` and `n_lines_removed` added or replaced.
    Blank lines are kept and not counted. A line shorter than a shingle only matches exact duplicates. Null or empty
    text is unchanged, and long text is not truncated. Rows with a null id are ordered by a hash of their text. Rows
    that share an id are not deduplicated against each other, so duplicate rows get the same result. Empty input
    produces empty output.
    """
    owner = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    texts = repartition_small_scan(docs.select(owner.alias("owner"), "text"))
    with Workspace(docs.sparkSession) as work:
        lines = work.save(
            _with_lsh_bands(_compute_minhashes(texts, similarity), similarity)
        )
        pairs = generate_pivot_pairs(
            lines.withColumn("buckets", array(*lines.drop("node", "owner").columns)),
            work,
        )
        candidates = work.save(
            _fetch_lines(
                texts,
                work.save(
                    _group_nodes_by_owner(lines, get_paired_nodes(pairs), "left_semi")
                ),
            )
        )
        compared = work.save(
            _compare_pairs(
                join_pair_nodes(pairs, candidates.select("node", "line")), similarity
            )
        )
        links = compared.where("is_linked").select("a", "b")
        add_differences = partial(_with_differences, compared=compared, work=work)
        forest = link_candidates(
            pairs,
            links,
            add_differences,
            partial(_find_tile_links, similarity=similarity),
            work,
        )

        components = work.save(find(candidates.drop("line"), forest, "node", "root"))
        representatives = components.groupBy("root").agg(
            min_by("node", struct("owner", "line_no", "node")).alias("node")
        )
        duplicates = work.save(
            components.select("node").subtract(representatives.select("node"))
        )
        retained_nodes = materialize(
            _group_nodes_by_owner(lines, duplicates, "left_anti")
        )
    # Explode the single-element result so that Spark does not recompute it for each struct field.
    results = with_result_columns(
        docs,
        retained_nodes,
        lambda matched: {"text": explode(_build_dedup_result(matched.nodes))},
        {"owner": owner},
    )
    return results.withColumns(
        {name: col("text")[name] for name in ("text", "n_lines", "n_lines_removed")}
    )


def _group_nodes_by_owner(lines: DataFrame, nodes: DataFrame, how: str) -> DataFrame:
    """Collect each owner's nodes that are in `nodes` ("left_semi") or not in `nodes` ("left_anti")."""
    return (
        lines.join(hint_shuffle_join(nodes), "node", how)
        .groupBy("owner")
        .agg(collect_list("node").alias("nodes"))
    )


def _strip_padding(line: Column) -> Column:
    """Trim padding from both ends of a line. `rtrim` scans the whole line, so it is only applied when needed."""
    has_trailing_padding = reduce(or_, map(line.endswith, PADDING_CHARS))
    return ltrim(
        when(has_trailing_padding, rtrim(line, lit(PADDING_CHARS))).otherwise(line),
        lit(PADDING_CHARS),
    )


def _last_shingle_start(encoded_line: Column, shingle_bytes: int) -> Column:
    return greatest(length(encoded_line) - (shingle_bytes - 1), lit(1))


def _explode_shingle_hashes(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Explode lines into rows of `node`, `owner` and several shingle hashes. A line's last row is padded by repeats."""
    charset, char_bytes = UTF_16
    shingle_bytes = similarity.shingle_chars * char_bytes
    offsets = range(0, SHINGLES_PER_ROW * char_bytes, char_bytes)
    lines = texts.select("owner", explode(split("text", "\n")).alias("line"))
    non_blank_lines = lines.withColumn("line", _strip_padding(col("line"))).where(
        "line <> ''"
    )
    encoded = non_blank_lines.select(
        xxhash64("line").alias("node"),
        "owner",
        encode("line", charset).alias("characters"),
    )
    starts = sequence(
        lit(1), _last_shingle_start(col("characters"), shingle_bytes), lit(offsets.stop)
    )
    chunk = substring("characters", col("start"), offsets[-1] + shingle_bytes)

    def hash_shingle_at(offset: int) -> Column:
        start = when(length("piece") >= offset + shingle_bytes, offset + 1).otherwise(1)
        return F.hash(substring("piece", start, shingle_bytes)).alias(f"hash_{offset}")

    chunks = encoded.withColumn("start", explode(starts)).withColumn("piece", chunk)
    return chunks.select("node", "owner", *map(hash_shingle_at, offsets))


def _compute_minhashes(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each distinct line's `node`, `owner` and minimum shingle hash per bin of a one-permutation MinHash.

    The minima are aggregated map-side, so no shingles or lines are shuffled. Each hash stores its bin index in the
    high bits, so XORing with one bin's index leaves a row's hashes from other bins too large to be the minimum.
    """
    n_bins = similarity.bands * similarity.band_rows
    shingles = _explode_shingle_hashes(texts, similarity)
    hash_columns = shingles.drop("node", "owner").columns
    binned = {
        name: expr(
            f"shiftleft(bigint(({name} & 65535) % {n_bins}), 32) | ({name} + {2**31})"
        )
        for name in hash_columns
    }
    bin_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({name}, 32)))" for name in hash_columns
        )
    )

    def min_hash_in_bin(bin_index: int) -> Column:
        xored_hashes = ", ".join(
            f"{name} ^ {bin_index << 32}L" for name in hash_columns
        )
        has_hash_in_bin = f"touched & shiftleft(1L, {bin_index}) <> 0"
        return expr(
            f"min(least({xored_hashes})) FILTER (WHERE {has_hash_in_bin})"
        ).alias(f"bin_{bin_index}")

    by_line = (
        shingles.withColumns(binned).withColumn("touched", bin_mask).groupBy("node")
    )
    return by_line.agg(
        F.min("owner").alias("owner"), *map(min_hash_in_bin, range(n_bins))
    )


def _with_lsh_bands(minhashes: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return one bucket column per LSH band. Empty bins (common in short lines) are densified in a fixed order."""
    bins = [name for name in minhashes.columns if name.startswith("bin_")]
    rng = random.Random(0)
    permutations = [
        expr(f"array({', '.join(map(str, rng.sample(range(len(bins)), len(bins))))})")
        for _ in bins
    ]

    def densify(min_hash: Column, index: Column) -> Column:
        return coalesce(
            min_hash,
            *(get("signature", permutation[index]) for permutation in permutations),
            array_min("signature"),
        )

    densified = when(
        reduce(or_, map(isnull, bins)), transform("signature", densify)
    ).otherwise(col("signature"))
    signatures = minhashes.withColumn("signature", array(*bins)).select(
        "node", "owner", densified.alias("signature")
    )
    bin_values = [get("signature", index) for index in range(len(bins))]
    buckets = [
        xxhash64(lit(band), *bin_values[band :: similarity.bands])
        for band in range(similarity.bands)
    ]
    return signatures.select(
        "node",
        "owner",
        *(bucket.alias(f"band_{band}") for band, bucket in enumerate(buckets)),
    )


def _first_line_positions(lines: Column, nodes: Column) -> Column:
    """Return the first position of each line whose hash is in `nodes`, using a sentinel that sorts just before it."""

    def make_entry(node: Column, line_no: Column) -> Column:
        return struct(node.alias("node"), line_no.alias("line_no"))

    def positions_after_sentinels(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: get(entries, index - 1)
            == make_entry(entry.node, lit(-1)),
        ).line_no

    sentinels = transform(nodes, lambda node: make_entry(node, lit(-1)))
    line_entries = transform(
        lines, lambda line, line_no: make_entry(xxhash64(_strip_padding(line)), line_no)
    )
    return bind(sort_array(concat(sentinels, line_entries)), positions_after_sentinels)


def _fetch_lines(texts: DataFrame, nodes_by_owner: DataFrame) -> DataFrame:
    """Return one row with `line` and `line_no` per requested `node`, even if its `owner` has multiple rows."""

    def extract_lines(lines: Column) -> Column:
        positions = _first_line_positions(lines, col("nodes"))
        return transform(
            positions, lambda line_no: struct(line_no, _strip_padding(lines[line_no]))
        )

    owner_texts = texts.join(hint_shuffle_join(nodes_by_owner), "owner")
    fetched = owner_texts.select(
        "owner",
        inline(bind(split("text", "\n"), extract_lines)).alias("line_no", "line"),
    )
    deduplicated = fetched.groupBy("owner", "line").agg(
        F.min("line_no").alias("line_no")
    )
    return deduplicated.withColumn("node", xxhash64("line"))


def _shingle_hashes(line_col: str, similarity: LineSimilarity) -> Column:
    charset, char_bytes = UTF_32
    shingle_bytes = similarity.shingle_chars * char_bytes

    def hash_shingles(encoded_line: Column) -> Column:
        starts = sequence(
            lit(1), _last_shingle_start(encoded_line, shingle_bytes), lit(char_bytes)
        )
        return transform(
            starts,
            lambda start: xxhash64(substring(encoded_line, start, shingle_bytes)),
        )

    return bind(encode(line_col, charset), hash_shingles)


def _meets_threshold(
    total_size: Column, diff_size: Column, similarity: LineSimilarity
) -> Column:
    """Check the Jaccard threshold for two sets, given their summed sizes and the size of their symmetric difference."""
    return diff_size * (100 + similarity.percent) <= total_size * (
        100 - similarity.percent
    )


def _compare_pairs(pairs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compare each follower with its pivot, returning `is_linked`, its `n_shingles` and the symmetric `difference`."""
    shingle_sets = pairs.select(
        "a",
        "b",
        *(
            _shingle_hashes(f"line_{side}", similarity).alias(f"set_{side}")
            for side in "ab"
        ),
    )
    differences = shingle_sets.select(
        "a",
        "b",
        size(array_distinct("set_b")).cast("long").alias("n_shingles"),
        array_except("set_a", "set_b").alias("lacking"),
        array_except("set_b", "set_a").alias("added"),
    )
    total_size = 2 * col("n_shingles") + size("lacking") - size("added")
    is_linked = _meets_threshold(
        total_size, size("lacking").cast("long") + size("added"), similarity
    ).alias("is_linked")
    return differences.select(
        "a",
        "b",
        "n_shingles",
        concat("lacking", "added").alias("difference"),
        is_linked,
    )


def _with_differences(
    followers: DataFrame, compared: DataFrame, work: Workspace
) -> DataFrame:
    """Add the `_compare_pairs` results and a parity bitmap in which each shingle of the difference flips one bit."""
    pivot_diffs = compared.selectExpr(
        "a AS pivot", "b AS node", "n_shingles", "difference"
    )
    joined = pivot_diffs.join(hint_shuffle_join(followers), ["pivot", "node"])
    entries = work.save(joined.withColumn("entry", monotonically_increasing_id()))
    bit_flips = entries.select(
        "entry", explode_outer("difference").alias("shingle")
    ).selectExpr(
        "entry",
        f"pmod(shingle >> 6, {len(PARITY_COLUMNS)}) AS word",
        "shiftleft(1L, int(shingle & 63)) AS bit",
    )
    parity_exprs = (
        f"coalesce(bit_xor(bit) FILTER (WHERE word = {n}), 0) AS {name}"
        for n, name in enumerate(PARITY_COLUMNS)
    )
    bitmaps = work.save(bit_flips.groupBy("entry").agg(*map(expr, parity_exprs)))
    return entries.join(hint_shuffle_join(bitmaps), "entry").drop("entry")


def _find_tile_links(tiles: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return one link from each line in `strays` to every other component in its tile that contains a similar line.

    The symmetric difference of two followers equals the symmetric difference of their differences from the pivot. The
    Hamming distance between their bitmaps is a lower bound on its size, which prunes most pairs before any set is built.
    """
    probe = col("stray")

    def add_if_linked(roots: Column, member: Column) -> Column:
        total_size = probe.n_shingles + member.n_shingles
        hamming_distance = reduce(
            add,
            (
                bit_count(probe[word].bitwiseXOR(member[word]))
                for word in PARITY_COLUMNS
            ),
        )
        overlap = size(array_intersect(probe.difference, member.difference))
        diff_size = (
            size(probe.difference).cast("long") + size(member.difference) - 2 * overlap
        )
        is_candidate = should_compare(probe, member) & ~array_contains(
            roots, member.root
        )
        is_linked = (
            is_candidate
            & _meets_threshold(total_size, hamming_distance, similarity)
            & _meets_threshold(total_size, diff_size, similarity)
        )
        return when(is_linked, array_append(roots, member.root)).otherwise(roots)

    linked_roots = aggregate("members", array().cast("array<long>"), add_if_linked)
    probes = tiles.select(explode("strays").alias("stray"), "members")
    return probes.select(probe.root.alias("a"), explode(linked_roots).alias("b"))


def _build_dedup_result(retained_nodes: Column) -> Column:
    """Build a single-struct array with the line counts and the `text` reduced to its retained and blank lines."""

    def remove_duplicates(lines: Column) -> Column:
        def build_struct(retained_positions: Column, blank_positions: Column) -> Column:
            text = concat_ws(
                "\n", transform(retained_positions, lambda line_no: lines[line_no])
            )
            return struct(
                when(col("text").isNotNull(), text).alias("text"),
                (size(lines) - size(blank_positions)).cast("long").alias("n_lines"),
                (size(lines) - size(retained_positions))
                .cast("long")
                .alias("n_lines_removed"),
            )

        def merge_with_blank_lines(blank_positions: Column) -> Column:
            retained_positions = sort_array(
                concat(
                    _first_line_positions(lines, coalesce(retained_nodes, array())),
                    blank_positions,
                )
            )
            return bind(
                retained_positions,
                lambda line_nos: build_struct(line_nos, blank_positions),
            )

        blank_positions_or_null = transform(
            lines, lambda line, line_no: when(_strip_padding(line) == "", line_no)
        )
        return bind(array_compact(blank_positions_or_null), merge_with_blank_lines)

    return transform(array(split(coalesce("text", lit("")), "\n")), remove_duplicates)
