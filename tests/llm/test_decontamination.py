import numpy as np

from tailmark.llm import bloom, decontamination
from tailmark.llm.decontamination import drop_contaminated, find_contamination
from tailmark.llm.hashing import random_odd_numbers
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_texts,
    prose,
    add_conflicting_columns,
    words,
)
from tests.rows import create_df, collect_as_dict


def benchmark(spark, items):
    return add_conflicting_columns(
        create_df(spark, "item_id bigint, text string", items)
    )


def test_hits_match_brute_force(spark):
    long_item = words(1, 30)
    items = [
        (2, prose(1, 30)),
        (10, prose(1, 12)),
        (10, prose(1, 12)),
        (3, "Öl"),
        (4, "Red-green BLUE"),
    ]
    items += [
        (5, "x " * 12),
        (6, None),
        (7, "?!"),
        (None, "nameless item"),
        (8, prose(2, 7)),
    ]
    texts = {
        0: f"{prose(3)} {', '.join(long_item[5:19]).replace('a', 'A')}! {prose(4)} {prose(1, 10)}",
        1: " ".join(long_item[:9]),
        2: replace_words(prose(1, 30), 9, 19, 29),
        3: "red green blue, RED GREEN; öl Öl, a nameless item",
        4: "x " * 25 + "y " + "x " * 9,
        5: f"{prose(2, 7)} {prose(2, 6)}",
        6: " ".join(long_item[20:]),
        **make_edge_case_texts(20),
    }
    docs = documents(spark, [*texts.items(), (3, texts[3]), (None, texts[4])])
    result_df = find_contamination(docs, benchmark(spark, items))
    expected = brute_force.contamination(texts | {None: texts[4]}, items)
    rows = result_df.select("doc_id", "n_words", "hit_words", "item_ids").collect()
    assert len(rows) == len(texts) + 2 and {row[0]: row[1:] for row in rows} == expected
    assert [len(expected[doc_id][1]) for doc_id in range(7)] == [
        24,
        0,
        0,
        6,
        25,
        7,
        10,
    ] and expected[0][2] == [2, 10]


def test_shared_instruction_prefix_is_joined_once(spark, monkeypatch):
    def capture_prefixes(*args):
        prefixes.append(original(*args))
        return prefixes[-1]

    prefixes, original = [], decontamination._prefixes
    monkeypatch.setattr(decontamination, "_prefixes", capture_prefixes)
    items = [
        (item_id, f"{prose(-1, 20)} answer{item_id}") for item_id in range(1000)
    ] + [(1000, prose(-2, 10))]
    texts = {
        doc_id: f"{prose(doc_id + 3, 9)} {prose(-1, 20)} answer{doc_id} {prose(-2, 9 + doc_id % 2)}"
        for doc_id in range(300)
    }
    result_df = find_contamination(documents(spark, texts), benchmark(spark, items))
    assert collect_as_dict(
        result_df, "doc_id", "n_words", "hit_words", "item_ids"
    ) == brute_force.contamination(texts, items)
    assert prefixes[0].count() == 11 + len(items)


def test_partial_containment_finds_an_edited_passage(spark):
    """Editing the second word changes two of the seven shingles; editing the third changes three."""
    docs = documents(
        spark, {position: replace_words(prose(1, 10), position) for position in (1, 2)}
    )
    result_df = find_contamination(
        docs, benchmark(spark, [(1, prose(1, 10))]), containment=0.7
    )
    assert collect_as_dict(result_df, "doc_id", "item_ids") == {1: [1], 2: []}


def test_empty_tables(spark):
    docs = documents(spark, {1: prose(1), None: None})
    assert sorted(
        drop_contaminated(docs, benchmark(spark, [])).collect(), key=repr
    ) == sorted(docs.collect(), key=repr)
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "one")])
        ).collect()
        == []
    )


def test_undersized_bloom_filter_has_bounded_false_positives_and_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_CELLS", 64)
    hashes = random_odd_numbers(0, 2000)
    bloom_filter = bloom.build_bloom_filter(
        create_df(spark, "key long", zip(hashes[:500].view(np.int64).tolist())), 500
    )
    matched_indices = bloom.probe_bloom_filter(bloom_filter, hashes)
    assert (
        len(bloom_filter) == 64
        and list(matched_indices[:500]) == list(range(500))
        and len(matched_indices) < 1000
    )
