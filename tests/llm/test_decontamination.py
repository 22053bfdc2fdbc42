import math
from collections import Counter
from random import Random

import pytest
import regex

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    to_multiset,
    generate_edited_text,
    preserves_extra_columns,
    generate_text,
    with_conflicting_columns,
)
from tierwise.llm.decontamination import (
    FULL_WEIGHT,
    MatchSettings,
    drop_contaminated,
    flag_contaminated,
    join_within_hamming_radius,
)
from tierwise.operators import joins

BENCHMARK_SCHEMA = "item_id long, text string"
INSTRUCTION = generate_text(50, 40)
BENCHMARK_ITEMS = [
    (1, generate_text(1, 15)),
    (2, generate_text(2, 60)),
    (3, generate_text(2, 60).upper()),
    (4, " ".join([generate_text(4, 6)] * 4)),
    (5, "too few words"),
    (6, None),
    *((10 + i, f"{INSTRUCTION} {generate_text(10 + i, 6)}") for i in range(6)),
]
ROWS = [
    (1, generate_text(1, 15)),
    (
        2,
        f"{generate_text(70, 300)} {generate_text(2, 60).title().replace(' ', ', ')}\n{generate_text(1, 15)}",
    ),
    (
        3,
        f"{generate_text(71, 20)} {generate_edited_text(2, 60, 30)} {generate_text(72, 20)}",
    ),
    (4, f"{generate_text(73, 20)} {generate_edited_text(2, 60, 10, 30, 50)}"),
    (5, generate_text(2, 30)),
    (6, generate_text(2, 55)),
    (7, f"{INSTRUCTION} {generate_text(74, 2)}"),
    (8, f"{generate_text(75, 9)} {BENCHMARK_ITEMS[-1][1]}"),
    (9, " ".join([generate_text(4, 6)] * 2)),
    (10, " ".join([generate_text(4, 6)] * 9)),
    (11, "too few words"),
    (12, f"{generate_text(76, 9000)} {generate_text(1, 15)}"),
    (1, generate_text(1, 15)),
    (None, generate_text(1, 15)),
    *EDGE_CASE_ROWS,
]


def tokenize_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def shingles(text):
    words = tokenize_words(text)
    return tuple(tuple(words[start : start + 5]) for start in range(len(words) - 4))


def brute_force_similarities(text):
    """Return each matching item's highest weighted Jaccard similarity over sliding windows of the item's size.

    Items shorter than one shingle require an exact match.
    """
    items = {
        shingles(item): item_id
        for item_id, item in reversed(BENCHMARK_ITEMS)
        if shingles(item)
    }
    item_frequency = Counter(shingle for item in items for shingle in set(item))

    def total_weight(multiset):
        return sum(
            n * math.ceil(FULL_WEIGHT / (1 + math.log(item_frequency[shingle] or 1)))
            for shingle, n in multiset.items()
        )

    doc_shingles, similarities = shingles(text), {}
    for item, item_id in items.items():
        if not set(item).isdisjoint(doc_shingles):
            windows = (
                Counter(doc_shingles[start : start + len(item)])
                for start in range(len(doc_shingles))
            )
            similarities[item_id] = max(
                total_weight(window & Counter(item))
                / total_weight(window | Counter(item))
                for window in windows
            )
    for item_id, item in BENCHMARK_ITEMS:
        if (
            0 < len(tokenize_words(item)) < 5
            and f" {' '.join(tokenize_words(item))} "
            in f" {' '.join(tokenize_words(text))} "
        ):
            similarities[item_id] = 1.0
    return {
        item_id: similarity
        for item_id, similarity in similarities.items()
        if similarity >= 0.8
    }


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_flagged_items_match_brute_force(table, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    result = flag_contaminated(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, ROWS)),
        table(BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
    ).collect()
    assert to_multiset(result, "doc_id", "text") == Counter(
        ROWS
    ) and preserves_extra_columns(result)
    assert {row.doc_id for row in result if row.contaminated} == {
        1,
        2,
        3,
        6,
        8,
        10,
        11,
        12,
        None,
    }
    for row in result:
        expected = brute_force_similarities(row.text)
        assert (row.item_ids, row.similarity) == (
            sorted(expected),
            max(expected.values(), default=0),
        )


def test_detects_short_items_and_scripts_without_spaces(table):
    # The benchmark items and documents are synthetic.
    items = ["Zorb", "red fox", "RED, fox!", "one two three four", "?!"]
    items += ["小猫在桌子下面睡觉", "แมวนอนใต้โต๊ะ", "蓝鲸", generate_text(1, 15)]
    expected = {
        "zorb": [0],
        "zorbs and a fox, red": [],
        "a red fox, a Red-Fox, then one two three four": [1, 3],
        "one two three and four?!": [],
        "他说小猫在桌子下面睡觉了": [5],
        "วันนี้แมวนอนใต้โต๊ะทั้งวัน": [6],
        "一头蓝鲸在桌子下面": [7],
        f"zorb {generate_text(1, 15)}": [0, 8],
        "": [],
    }
    docs = table(DOCUMENT_SCHEMA, list(enumerate(expected)))
    benchmark = table(BENCHMARK_SCHEMA, list(enumerate(items)))
    result = flag_contaminated(docs, benchmark).collect()
    assert {row.text: row.item_ids for row in result} == expected
    assert all(
        row.similarity == row.contaminated == bool(row.item_ids) for row in result
    )


def test_hamming_join_returns_each_pair_within_radius_once(table):
    rng, settings = Random(1), MatchSettings()
    bit_masks = [1 << position for position in range(63)] + [-(1 << 63)]
    items = [(9, item, sum(rng.sample(bit_masks, 32))) for item in range(20)]
    windows = [
        (9, key, items[key % 20][2] ^ sum(rng.sample(bit_masks, key % 23)))
        for key in range(400)
    ]
    result = join_within_hamming_radius(
        table("size int, key long, fingerprint long", windows),
        table("size int, item long, fingerprint long", items),
        settings,
    )
    assert to_multiset(result.collect(), "key", "item") == Counter(
        (key, item)
        for _, key, window_fingerprint in windows
        for _, item, item_fingerprint in items
        if ((window_fingerprint ^ item_fingerprint) % 2**64).bit_count()
        <= settings.radius
    )


def test_empty_tables(table):
    assert (
        drop_contaminated(
            table(DOCUMENT_SCHEMA, ROWS[:3]), table(BENCHMARK_SCHEMA, [])
        ).count()
        == 3
    )
    assert (
        flag_contaminated(
            table(DOCUMENT_SCHEMA, []), table(BENCHMARK_SCHEMA, BENCHMARK_ITEMS[:1])
        ).collect()
        == []
    )
