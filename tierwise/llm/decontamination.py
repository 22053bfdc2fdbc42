"""Detects benchmark contamination using SimHash over item-sized sliding windows. Uses only Spark SQL functions.

Each text is tokenised into word shingles. Shingles that occur in many benchmark items are down-weighted, so that
a shared instruction does not count as contamination. Out-of-vocabulary shingles (in no item) get full weight.

1. Compute a 64-bit SimHash for every item, and for every document window with as many shingles as some item.
   Out-of-vocabulary shingles could only add noise, so they are excluded from the fingerprint.
   This also prunes nearly all windows: those with too little in-vocabulary weight cannot reach the threshold,
   and one that does not start with a shingle of the item never scores higher than the next window.
2. Fingerprints within the Hamming radius have a block that differs by at most ``radius // n_blocks`` bits.
   Items are indexed under all such variants of each block, so an equi-join finds every pair within the radius
   (multi-index hashing; Norouzi, Punjani and Fleet, 2012).
3. Verify candidates with the exact weighted Jaccard similarity of the two shingle multisets.

An item with fewer words than a shingle is matched exactly, using a single hash of all its words.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_position,
    bit_count,
    bit_get,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tierwise.functions.columns import collection_literal
from tierwise.llm.corpus import bind_once, row_hash, text_or_empty, join_results
from tierwise.llm.runtime import Materializer, keep, get_shuffle_partitions, workspace
from tierwise.operators.joins import KeyedTable

ITEM_ID = "item_id"
FULL_WEIGHT = 255
# Maximum number of 64-bit slots in the Bloom filter of benchmark shingles, regardless of benchmark size.
BLOOM_FILTER_SLOTS = 2**20

_WORD_CHARS = r"\p{L}\p{M}\p{N}"
# Thai, Lao, Burmese, Khmer, kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_CHARS = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}\x{31F0}-\x{31FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
_WORD_PATTERN = rf"[[{_WORD_CHARS}]&&[^{_UNSPACED_SCRIPT_CHARS}]]+|[{_WORD_CHARS}]"


@dataclass(frozen=True)
class MatchSettings:
    """Contamination thresholds and Hamming search parameters.

    At a similarity of 0.8, fingerprints differ in about 7 bits, and in more than 17 bits for 1 in 10,000 pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 17
    n_blocks: int = 6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.radius < 0
            or not 1 <= self.n_blocks <= 64
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(f"Impossible settings: {self}.")

    @property
    def block_radius(self) -> int:
        """Per-block Hamming radius. Fingerprints within ``radius`` have at least one block within this distance."""
        return self.radius // self.n_blocks

    def variants(self) -> dict[int, list[int]]:
        """Map each block's bit mask to all XOR masks that flip up to ``block_radius`` of its bits."""
        bit_values = [1 << bit for bit in range(63)] + [-(1 << 63)]
        blocks = [
            bit_values[offset :: self.n_blocks] for offset in range(self.n_blocks)
        ]
        return {
            sum(bits): [
                sum(flipped)
                for n in range(self.block_radius + 1)
                for flipped in combinations(bits, n)
            ]
            for bits in blocks
        }


def _words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(_WORD_PATTERN), 0).alias(
        "words"
    )


def _explode_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Explode ``words`` into one row per ``shingle``, with its ``position`` and the text's ``length`` in shingles."""
    length = col("length")
    position = col("position")
    return (
        texts.withColumn("length", F.size("words") - shingle_words + 1)
        .withColumn("position", explode(when(length > 0, sequence(lit(0), length - 1))))
        .withColumn(
            "shingle",
            xxhash64(
                *(col("words")[position + offset] for offset in range(shingle_words))
            ),
        )
        .drop("words")
    )


def _pack_feature(digest: Column, weight: Column) -> Column:
    """Pack the weight into the lowest byte of the hash, so that features can be intersected as arrays of longs."""
    return digest.bitwiseAND(~FULL_WEIGHT) + weight


def _unpack_weight(feature: Column) -> Column:
    return feature.bitwiseAND(FULL_WEIGHT)


def _total_weight(features: Column | str) -> Column:
    return aggregate(
        features,
        lit(0).cast("long"),
        lambda acc, feature: acc + _unpack_weight(feature),
    )


def _multiset_to_set(features: Column) -> Column:
    """Rehash each feature with its occurrence index, so that duplicates become distinct features."""

    def rehash_occurrences(sorted_features: Column) -> Column:
        return transform(
            sorted_features,
            lambda x, i: _pack_feature(
                xxhash64(x, i - array_position(sorted_features, x)), _unpack_weight(x)
            ),
        )

    return bind_once(sort_array(features), rehash_occurrences)


def simhash(features: Column | str) -> Column:
    """Compute a 64-bit SimHash, where each bit is the weighted majority of that bit in the feature hashes."""
    zero = lit(0).cast("long")

    def append_bit(fingerprint: Column, bit: Column) -> Column:
        weighted_sum = aggregate(
            features,
            zero,
            lambda acc, x: acc
            + _unpack_weight(x) * (2 * bit_get(xxhash64(x), bit) - 1),
        )
        return shiftleft(fingerprint, 1) + (weighted_sum > 0).cast("long")

    return aggregate(sequence(lit(0), lit(63)), zero, append_bit)


def _build_vocabulary(item_shingles: DataFrame) -> KeyedTable:
    """Map each benchmark shingle to its weighted ``feature`` and the ``sizes`` of the items that contain it."""
    weight = ceil(FULL_WEIGHT / (1 + log(count_distinct("item"))))
    entries = item_shingles.groupBy("shingle").agg(
        _pack_feature(col("shingle"), weight).alias("feature"),
        sort_array(collect_set("length")).alias("sizes"),
    )
    return KeyedTable.build(entries, ["shingle"])


def _apply_bloom_filter(shingles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Prefilter with a Bloom filter of the vocabulary, to avoid shuffling the whole corpus for a large benchmark."""
    slot = shiftrightunsigned("shingle", 18) % BLOOM_FILTER_SLOTS
    first, second, third = (
        expr(f"shiftleft(1L, int(shingle >> {shift} & 63))") for shift in (0, 6, 12)
    )
    bits = first.bitwiseOR(second).bitwiseOR(third)
    bloom_filter = vocabulary.groupBy(slot.alias("slot")).agg(
        bit_or(bits).alias("bits")
    )
    might_contain = (slot == col("slot")) & (bits.bitwiseAND(col("bits")) == bits)
    return shingles.join(broadcast(bloom_filter), might_contain, "left_semi")


def _build_candidate_windows(
    hits: DataFrame, max_item_length: int, similarity: float
) -> DataFrame:
    """Return ``size``, ``features``, ``weight`` and ``fingerprint`` for each window that could reach the threshold.

    Hits are grouped into overlapping chunks of twice the maximum item length, so row size does not grow with
    document length. The data is small but CPU-intensive, so an explicit repartition prevents partition coalescing.
    """
    start = col("position")
    size = col("size")
    chunk = floor(col("position") / max_item_length)
    window_starts = F.filter(
        "nearby", lambda hit: floor(hit["position"] / max_item_length) == col("stretch")
    )
    window_hits = F.filter(
        "nearby", lambda hit: hit["position"].between(start, start + size - 1)
    )
    n_out_of_vocab = least(size, col("length") - start) - F.size("features")
    return (
        hits.withColumn("stretch", explode(array(chunk, chunk - 1)))
        .repartition(get_shuffle_partitions(hits.sparkSession), "key", "stretch")
        .groupBy("key", "length", "stretch")
        .agg(collect_set(struct("position", "feature", "sizes")).alias("nearby"))
        .select("key", "length", "nearby", inline(window_starts))
        .withColumn("size", explode("sizes"))
        .withColumn("features", window_hits["feature"])
        .withColumn(
            "weight",
            _total_weight("features") + n_out_of_vocab.cast("long") * FULL_WEIGHT,
        )
        .filter(try_divide(_total_weight("features"), "weight") >= similarity)
        .select(
            "key", "size", "weight", _multiset_to_set(col("features")).alias("features")
        )
        .withColumn("fingerprint", simhash("features"))
    )


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Join each window once to every ``item`` with the same ``size`` and a ``fingerprint`` within the radius."""
    variants = settings.variants()
    masks = collection_literal(list(variants), "array<long>")
    flips = collection_literal(list(variants.values()), "array<array<long>>")
    fingerprint = col("fingerprint")
    mask = col("mask")
    index = (
        items.select(
            "size", "item", "fingerprint", posexplode(masks).alias("block", "mask")
        )
        .withColumn("flip", explode(flips[col("block")]))
        .groupBy(
            "size",
            "mask",
            fingerprint.bitwiseAND(mask).bitwiseXOR(col("flip")).alias("bits"),
        )
        .agg(collect_list(struct("item", "fingerprint")).alias("entries"))
        .select(
            "size",
            "mask",
            "bits",
            "entries.item",
            col("entries.fingerprint").alias("indexed"),
        )
    )

    def is_first_matching_block(_: Column, i: Column) -> Column:
        diff_bits = col("indexed")[i].bitwiseXOR(fingerprint)
        matching_blocks = F.filter(
            masks,
            lambda block_mask: bit_count(diff_bits.bitwiseAND(block_mask))
            <= settings.block_radius,
        )
        return (bit_count(diff_bits) <= settings.radius) & (matching_blocks[0] == mask)

    probes = windows.withColumn("mask", explode(masks)).withColumn(
        "bits", fingerprint.bitwiseAND(mask)
    )
    joined = KeyedTable.build(index, ["size", "mask", "bits"]).attach(probes, "key")
    return joined.select(
        *windows.columns,
        explode(F.filter("item", is_first_matching_block)).alias("item"),
    )


def _find_short_item_matches(
    texts: DataFrame, items: DataFrame, sizes: list[int], materialize: Materializer
) -> DataFrame:
    """Return ``key``, ``item_id`` and a ``similarity`` of 1 for exact matches of items with a word count in ``sizes``."""
    short_items = items.filter(F.size("words").isin(sizes))
    entries = short_items.select(
        col("item").alias("shingle"), ITEM_ID, lit(1.0).alias("similarity")
    )
    index = KeyedTable.build(entries, ["shingle"])
    n_windows = F.size("words") - col("size") + 1
    windows = (
        texts.withColumn("size", explode(lit(sizes)))
        .withColumn("start", explode(when(n_windows > 0, sequence(lit(1), n_windows))))
        .select("key", xxhash64(F.slice("words", "start", "size")).alias("shingle"))
    )
    joined = index.attach(
        materialize(_apply_bloom_filter(windows, index.frame).distinct()), "key"
    )
    return joined.filter(col("similarity").isNotNull()).select(
        "key", ITEM_ID, "similarity"
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    with workspace(docs.sparkSession) as materialize:
        distinct_items = benchmark.groupBy(_words()).agg(F.min(ITEM_ID).alias(ITEM_ID))
        distinct_items = materialize(
            distinct_items.withColumn("item", xxhash64("words"))
        )
        item_shingles = materialize(
            _explode_shingles(distinct_items, settings.shingle_words)
        )
        max_item_length = item_shingles.agg(F.max("length")).first()[0] or 1
        vocabulary = _build_vocabulary(item_shingles)
        items = materialize(
            vocabulary.attach(item_shingles, "item")
            .groupBy("item", ITEM_ID, col("length").alias("size"))
            .agg(_multiset_to_set(collect_list("feature")).alias("item_features"))
            .withColumns(
                {
                    "item_weight": _total_weight("item_features"),
                    "fingerprint": simhash("item_features"),
                }
            )
        )

        texts = docs.select(row_hash().alias("key"), _words())
        shingles = _explode_shingles(texts, settings.shingle_words)
        hits = vocabulary.attach(
            materialize(_apply_bloom_filter(shingles, vocabulary.frame)), "key"
        )
        windows = materialize(
            _build_candidate_windows(
                hits.filter(col("feature").isNotNull()),
                max_item_length,
                settings.similarity,
            )
        )

        shared_weight = col("shared")
        matches = (
            KeyedTable.build(items.drop("size", "fingerprint"), ["item"])
            .attach(join_within_hamming_radius(windows, items, settings), "key")
            .withColumn(
                "shared", _total_weight(array_intersect("features", "item_features"))
            )
            .withColumn(
                "similarity",
                shared_weight / (col("weight") + col("item_weight") - shared_weight),
            )
            .filter(col("similarity") >= settings.similarity)
            .select("key", ITEM_ID, "similarity")
        )
        short_items = distinct_items.filter(
            F.size("words").between(1, settings.shingle_words - 1)
        )
        if sizes := short_items.agg(collect_set(F.size("words"))).first()[0]:
            matches = matches.union(
                _find_short_item_matches(texts, distinct_items, sizes, materialize)
            )
        item_ids = sort_array(collect_set(ITEM_ID)).alias("item_ids")
        return keep(
            matches.groupBy("key").agg(
                item_ids, F.max("similarity").alias("similarity")
            )
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Flag documents that contain an exact or near match of an item in ``benchmark`` (``item_id``, ``text``).

    Adds ``contaminated``, the matched ``item_ids`` and their maximum ``similarity``, which is 0 if none match.
    Case, punctuation and whitespace are ignored. Windows can start at any word and are truncated at the end of
    the text. An item with fewer words than a shingle must match word for word. In scripts that are written
    without spaces, such as Chinese and Thai, each character is a word.

    Texts and items that are null or have no words never match. Items with the same words are deduplicated,
    keeping the minimum id. Each row is evaluated on its own text, even if it is a duplicate or has a null id.
    Other columns are preserved unless they share a name with an output column. An empty benchmark flags nothing.
    """

    def build_flags(match: Column) -> Column:
        return struct(
            match.isNotNull().alias("contaminated"),
            coalesce(match["item_ids"], array()).alias("item_ids"),
            coalesce(match["similarity"], lit(0.0)).alias("similarity"),
        )

    return join_results(
        docs,
        row_hash(),
        _find_benchmark_matches(docs, benchmark, settings),
        build_flags,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, and return the rest unchanged."""
    matches = _find_benchmark_matches(docs, benchmark, settings)
    return docs.join(matches, row_hash() == matches["key"], "left_anti")
