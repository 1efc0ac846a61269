import random
import re
from collections import Counter

import pytest

from ordermill.llm.corpus import read_table
from ordermill.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    hash_shingles,
)
from ordermill.llm.queries import benchmark_leaks
from tests.comparison import to_multiset, to_tuples
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.rows import make_df


def benchmark(spark, items):
    return make_df(spark, items, "item_id long, text string")


def shingles(text):
    words = re.findall(r"\w+", (text or "").casefold())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_leaks(rows, items, min_containment=0.8):
    item_shingles = [
        (item_id, item_set)
        for item_id, text in set(items)
        if (item_set := shingles(text))
    ]
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    containments = (
        (doc_id, item_id, len(item_set & doc_set) / len(item_set))
        for doc_id, doc_set in doc_shingles
        for item_id, item_set in item_shingles
    )
    return Counter(leak for leak in containments if leak[2] >= min_containment)


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(min_containment=0.5, block_shingles=3000)],
    ids=str,
)
def test_leaks_match_brute_force(spark, search):
    rng = random.Random(0)
    items = [
        (n, generate_text(500 + n, size))
        for n, size in enumerate([2, 5, 6, 9, 14, 20, 21, 37, 60, 300, 6000])
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{LONG_TEXT} {items[1][1]}"),
        (2, items[0][1].upper() + "?"),
        (None, items[3][1]),
    ]
    for doc_id in range(100, 400):
        words = rng.choice(items)[1].split()
        words = words[: round(len(words) * rng.choice([0.5, 0.8, 0.86, 0.9, 1]))]
        split_index = rng.choice([0, len(words) // 2])
        parts = [
            generate_text(doc_id, rng.randint(0, 900)),
            *words[:split_index],
            generate_text(-doc_id, 200),
            *words[split_index:],
        ]
        rows.append((doc_id, rng.choice([" ", ",\n"]).join(parts)))
    items += [items[4], (None, items[5][1]), (50, None), (51, "?!")]
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark, items), search).drop(
        "text_hash"
    )
    expected = brute_force_leaks(rows, items, search.min_containment)
    assert to_multiset(leaks_df) == expected and {(1, 1, 1.0), (2, 0, 1.0)} <= set(
        expected
    )


def test_word_boundaries_match_regex_for_all_characters():
    text = "a".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    words = re.findall(r"\w+", text.casefold())
    hashes = hash_shingles(text, 1).tolist()
    assert (
        len(hashes) == len(words)
        and hashes == hash_shingles(" ".join(words), 1).tolist()
    )


def test_leaks_do_not_span_adjacent_documents(spark):
    words = generate_text(1, 20).split()
    texts = [
        " ".join(words[:12]),
        " ".join(words[8:]),
        None,
        " ".join(words),
        "",
        "other",
    ]
    leaks_df = find_leaks(
        documents(spark, list(enumerate(texts)), partitions=1),
        benchmark(spark, [(0, generate_text(1, 20))]),
    )
    assert to_tuples(leaks_df.drop("text_hash")) == [(3, 0, 1.0)]


def test_corpus_flags_match_brute_force(spark, data_dir):
    rows = to_tuples(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    leak_counts = Counter(
        leak[0]
        for leak in brute_force_leaks(
            rows, to_tuples(read_table(spark, data_dir, "benchmark"))
        )
    )
    expected = Counter(
        (doc_id, doc_id in leak_counts, leak_counts[doc_id]) for doc_id, _ in rows
    )
    assert (
        leak_counts
        and to_multiset(benchmark_leaks(spark, data_dir).drop("containment"))
        == expected
    )


def test_drops_only_contaminated_rows_with_duplicate_ids(spark, without_broadcasts):
    contaminated_rows = [
        (9006, generate_text(1)),
        (None, generate_text(1)),
        (1, generate_text(1)),
        (1, generate_text(1)),
    ]
    clean_df = drop_contaminated(
        documents(spark, EDGE_CASE_ROWS + contaminated_rows),
        benchmark(spark, [(0, generate_text(1, 20))]),
    )
    assert to_multiset(clean_df) == to_multiset(documents(spark, EDGE_CASE_ROWS))


def test_empty_tables(spark):
    assert to_tuples(
        flag_contaminated(documents(spark, [(1, "text")]), benchmark(spark, []))
    ) == [(1, False, 0, 0.0)]
    assert flag_contaminated(
        documents(spark, []), benchmark(spark, [(0, generate_text(1))])
    ).isEmpty()
