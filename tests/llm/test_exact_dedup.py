from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import (
    create_map,
    lit,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from loadwright.llm.exact_dedup import HashIndex, build_index, drop_exact_duplicates
from tests.llm.corpus import (
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import multiset, make_df, collect_rows


def make_duplicate_texts() -> list:
    rng = Random(0)
    texts = [generate_prose(rng, 6) for _ in range(200)]
    texts += [
        rng.choice(texts).replace(" ", rng.choice(["", "\t "])) for _ in range(80)
    ]
    return [
        *texts,
        *["the same again"] * 150,
        "the  same again",
        None,
        "",
        " ",
        "\u00a0",
        "é",
        "É",
    ]


def reference_duplicate_groups(texts: list):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups["".join(split_words(text))].append(doc_id)
    for normalized_text, doc_ids in groups.items():
        keep_id = min(doc_ids, key=lambda doc_id: (-len(texts[doc_id] or ""), doc_id))
        digest = sha256(normalized_text.encode()).hexdigest()
        yield from (
            (doc_id, keep_id, len(doc_ids), doc_id == keep_id, digest)
            for doc_id in doc_ids
        )


@pytest.mark.parametrize("hash_bits", [64, 3])
def test_groups_are_exact_despite_hash_collisions(spark, hash_bits):
    def weak_hash(content):
        return shiftleft(xxhash64(content), 64 - hash_bits)

    texts = make_duplicate_texts()
    index = build_index(
        make_documents_df(spark, texts), bucket_bytes=1500, hash_function=weak_hash
    )
    assert collect_rows(index.groups()) == multiset(*reference_duplicate_groups(texts))


def test_oversized_buckets_split_and_hot_key_uses_overflow_pages(spark, tmp_path):
    def skewed_hash(content):
        return shiftrightunsigned(xxhash64(content), 2)

    index_path = str(tmp_path / "index")
    build_index(
        make_documents_df(spark, make_duplicate_texts()), index_path, 1500, skewed_hash
    )
    index = HashIndex.open(spark, index_path)
    directory = dict(index.directory.select("slot", "bucket").collect())
    depth = len(directory).bit_length() - 1
    assert sorted(directory) == list(range(2**depth))
    assert len({bucket.bit_length() for bucket in directory.values()}) > 2
    for slot, bucket in directory.items():
        assert bin(slot + 2**depth).startswith(bin(bucket))

    entries = index.entries.collect()
    assert all(
        directory[entry.key >> (63 - depth)] == entry.bucket for entry in entries
    )
    assert (
        max(collect_rows(index.entries.filter("page = 0"), "bucket").values())
        <= 1500 / 64
    )
    assert max(collect_rows(index.entries, "key page").values()) < 50


def test_handles_edge_case_rows(odd_docs):
    actual = collect_rows(
        build_index(odd_docs).groups(), "doc_id keep_id group_size kept"
    )
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (4, 5, 6, 8, None)]
    blank_rows = [(doc_id, 3, 3, doc_id == 3) for doc_id in (1, 2, 3)]
    assert actual == multiset(
        *unique_rows, *blank_rows, (7, 7, 2, True), (7, 7, 2, False)
    )


def test_deduplication_preserves_full_rows_with_null_or_duplicate_ids(
    spark, small_and_large
):
    expected_rows = [
        (2, "a  b"),
        (3, "twice"),
        (4, "c  d"),
        (1, "other"),
        (None, "x y"),
        (6, " "),
    ]
    duplicate_rows = [
        (1, "a b"),
        (3, "twice"),
        (4, "cd"),
        (None, "xy"),
        (None, "other"),
        (5, None),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", *duplicate_rows, *expected_rows)
    )
    docs_df = docs_df.withColumn("text_sha256", create_map(lit("my"), lit("own")))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_rows(deduplicated_df, "doc_id text") == multiset(*expected_rows)


def test_empty_input_returns_no_rows(no_docs):
    assert build_index(no_docs).groups().count() == 0
    assert drop_exact_duplicates(no_docs).count() == 0
