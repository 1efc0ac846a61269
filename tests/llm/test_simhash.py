import itertools
import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from ordermill.llm.corpus import read_table
from ordermill.llm.pigeonring import PigeonringConfig, find_near_duplicate_edges
from ordermill.llm.queries import near_duplicate_groups
from ordermill.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.comparison import to_multiset, to_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.plain_python import find_connected_components
from tests.rows import make_df


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = "".join(
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    )
    return int(
        "".join(
            str(int(2 * hash_bits[bit::64].count("1") > len(shingles)))
            for bit in range(64)
        ),
        2,
    )


def brute_force_near_pairs(fingerprints, max_distance):
    pairs = itertools.combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def brute_force_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = find_connected_components(
        brute_force_near_pairs((value for _, value in fingerprints), 2)
    )
    min_doc_ids = {}
    for doc_id, value in sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    ):
        min_doc_ids[roots.get(value, value)] = doc_id
    return Counter(
        (doc_id, f"{value:016x}", min_doc_ids.get(roots.get(value, value)))
        for doc_id, value in fingerprints
    )


def test_corpus_groups_match_brute_force(spark, data_dir):
    rows = to_tuples(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    assert to_multiset(near_duplicate_groups(spark, data_dir)) == brute_force_groups(
        rows
    )


def test_groups_match_brute_force_for_edge_cases_and_many_near_duplicates(
    spark, tmp_path
):
    short_texts = [
        "One",
        "one",
        "a\x0bb",
        "A \x0c B",
        "a\u00a0b",
        "a\x1cb",
        "É",
        "é",
        "a b c d",
        "x " * 50,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(short_texts),
        *(
            (100 + n, f"{generate_text(1, 300)} {generate_text(n, n % 4)}")
            for n in range(200)
        ),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(
        near_duplicate_groups(spark, str(tmp_path))
    ) == brute_force_groups(rows)


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(),
        PigeonringConfig(max_bucket=24),
        PigeonringConfig(3, 5),
        PigeonringConfig(0),
    ],
    ids=str,
)
def test_pigeonring_connected_components_match_brute_force(spark, configure, ring):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    rng, fingerprints = random.Random(0), {0, -1, -(2**63), 2**63 - 1}
    for first_bit, second_bit in itertools.combinations(range(64), 2):
        base = rng.getrandbits(64)
        fingerprints |= {
            base - 2**63,
            (base ^ 1 << first_bit ^ 1 << second_bit) - 2**63,
        }
    fingerprints |= {
        12345 ^ sum(1 << bit for bit in rng.sample(range(0, 60, 3), rng.randint(2, 7)))
        for _ in range(150)
    }
    edges_df = find_near_duplicate_edges(
        make_df(spark, [(value,) for value in fingerprints], "fingerprint long"), ring
    )
    assert find_connected_components(to_tuples(edges_df)) == find_connected_components(
        brute_force_near_pairs(fingerprints, ring.max_distance)
    )


def test_drop_near_duplicates_keeps_one_document_per_group(spark, without_broadcasts):
    text = generate_text(1, 3000)
    rows = [
        (5, text),
        (3, text.upper()),
        (4, text + " more"),
        (6, generate_text(6)),
        *EDGE_CASE_ROWS,
    ]
    expected = [row for row in dict.fromkeys(rows) if row[0] not in (4, 5, 9002, 9003)]
    assert to_multiset(drop_near_duplicates(documents(spark, rows))) == to_multiset(
        documents(spark, expected)
    )


def test_empty_corpus(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
