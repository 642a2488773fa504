from tailmark.llm import queries
from tailmark.llm.paragraphs import remove_repeated_paragraphs
from tests.llm import brute_force
from tests.llm.corpora import documents, replace_words, make_edge_case_texts, prose
from tests.rows import collect_as_dict, get_physical_plan


def test_line_deduplication_matches_brute_force(spark):
    chain = [
        replace_words(prose(1, 36), *positions)
        for positions in ([], [0, 1], [0, 1, 34, 35])
    ]
    texts = {
        5: f"{chain[2]}\nA short line.\n{prose(2, 30)}",
        3: f"A short line.\n{chain[0]}\n\n{prose(3, 30)}\n{prose(3, 30)}",
        9: chain[1].upper(),
        11: f"{replace_words(chain[0], 10, 20)}\n{prose(2, 30)}\n",
        **{
            doc_id: f"{prose(doc_id, 25)}\n{prose(4, 22)}\n{prose(-doc_id, 5)}"
            for doc_id in range(100, 300)
        },
        **make_edge_case_texts(20),
    }
    result_df = remove_repeated_paragraphs(
        documents(spark, [*texts.items(), (3, texts[3]), (None, prose(3, 30))])
    )
    rows = result_df.collect()
    expected = brute_force.deduplicate_paragraphs(texts) | {None: ""}
    assert len(rows) == len(texts) + 2 and all(
        row.text == expected[row.doc_id] for row in rows
    )
    assert expected[5] == f"A short line.\n{prose(2, 30)}" and expected[9] == ""
    assert {row.doc_id: row.n_chars_removed for row in rows}[5] == len(chain[2]) + 1


def test_removes_duplicate_passages_embedded_in_text(spark):
    passages = {doc_id: prose(1000 + doc_id, 50 + doc_id) for doc_id in range(40)}
    texts = {
        doc_id: f"{prose(2000 + doc_id)} {passage} {prose(3000 + doc_id)}"
        for doc_id, passage in passages.items()
    }
    for doc_id, passage in passages.items():
        texts[100 + doc_id] = (
            f"{prose(4000 + doc_id)} | {passage.replace(' of ', '\nof ', doc_id % 3)} | {prose(5000 + doc_id)}"
        )
    texts[200] = f"{prose(6)} {' '.join(passages[0].split()[:30])} {prose(7)}"
    actual = collect_as_dict(
        remove_repeated_paragraphs(documents(spark, texts)), "doc_id", "text"
    )

    assert all(actual[doc_id] == texts[doc_id] for doc_id in [*passages, 200])
    for doc_id in passages:
        before, remainder, after = actual[100 + doc_id].split("|")
        assert (before.strip(), after.strip()) == (
            prose(4000 + doc_id),
            prose(5000 + doc_id),
        )
        assert len(remainder.split()) <= 24


def test_near_duplicate_removal_within_lines_matches_brute_force(spark, tmp_path):
    def embed_passages(doc_id: int, *passages: str) -> str:
        delimited = [
            f"a{doc_id}x{n} {passage} z{doc_id}x{n}"
            for n, passage in enumerate(passages)
        ]
        return " ".join(
            f"{prose(9000 + 9 * doc_id + n, 60 + doc_id % 97)} {passage}"
            for n, passage in enumerate(delimited)
        )

    edits = {
        40: [],
        46: [],
        60: [30],
        61: [2],
        62: [20, 40],
        150: [20, 80, 140],
        400: [200],
        401: range(0, 401, 15),
    }
    texts = {size: embed_passages(size, prose(size, size)) for size in edits}
    texts |= {
        1000
        + size: embed_passages(
            1000 + size, replace_words(prose(size, size), *edits[size])
        )
        for size in edits
    }
    texts |= {
        2000: embed_passages(2000, prose(7, 70), replace_words(prose(7, 70), 35)),
        1: embed_passages(1, prose(400, 55)),
    }
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.paragraph_dedup(spark, str(tmp_path))
    actual = {
        doc_id: text.split()
        for doc_id, text in collect_as_dict(result_df, "doc_id", "text").items()
    }
    assert actual == brute_force.deduplicate_passages(texts)
    n_removed = {
        doc_id: n
        for doc_id, text in texts.items()
        if (n := len(text.split()) - len(actual[doc_id]))
    }
    assert n_removed == {
        400: 55,
        1046: 46,
        1060: 60,
        1061: 58,
        1150: 150,
        1400: 400,
        2000: 70,
    }
    assert get_physical_plan(result_df).count("Exchange hashpartitioning") <= 2


def test_keeps_passage_when_first_occurrence_is_in_a_removed_line(spark):
    line, passage = prose(1, 900), prose(2, 60)
    texts = {
        1: line,
        2: f"{line} {passage}",
        3: f"{prose(3)} A {passage} B {prose(4)}",
        4: f"C {passage} D {prose(5)}",
    }
    actual = collect_as_dict(
        remove_repeated_paragraphs(documents(spark, texts)), "doc_id", "text"
    )
    assert actual == texts | {2: "", 4: f"C  D {prose(5)}"}


def make_periodic_text(period: int, n_words: int) -> str:
    return " ".join(f"p{period}w{i % period}" for i in range(n_words))


def test_removes_periodic_passages_regardless_of_source_length(spark):
    lengths = {1: (400, 400), 2: (400, 150), 5: (70, 400), 13: (400, 400)}
    texts = {
        doc_id: f"{prose(doc_id)} a{doc_id} | {make_periodic_text(period, n_words)} | z{doc_id} {prose(1000 + doc_id)}"
        for period, word_counts in lengths.items()
        for doc_id, n_words in zip((period, 100 + period), word_counts)
    }
    actual = collect_as_dict(
        remove_repeated_paragraphs(documents(spark, texts)), "doc_id", "text"
    )
    for period in lengths:
        parts = actual[100 + period].split("|")
        assert (
            actual[period] == texts[period]
            and parts[::2] == texts[100 + period].split("|")[::2]
        )
        assert len(parts[1].split()) <= 24


def test_removes_duplicate_passages_at_exact_boundaries(spark):
    passages = [prose(1000 + doc_id, 50 + doc_id) for doc_id in range(30)] + [
        make_periodic_text(period, 400) for period in range(1, 14)
    ]
    texts = {
        doc_id: f"{prose(2000 + doc_id)} A {passage} B {prose(3000 + doc_id)}"
        for doc_id, passage in enumerate(passages)
    }
    expected = dict(texts)
    for doc_id, passage in enumerate(passages):
        before = f"{prose(4000 + doc_id)} Ç "
        after = f" D {prose(5000 + doc_id)}"
        prefix = f"{prose(6000 + doc_id)} E "
        suffix = f" F {prose(7000 + doc_id)}"
        texts |= {
            100 + doc_id: before + passage + after,
            200 + doc_id: passage + suffix,
            300 + doc_id: prefix + passage,
        }
        expected |= {
            100 + doc_id: before + after,
            200 + doc_id: suffix,
            300 + doc_id: prefix,
        }
    rows = remove_repeated_paragraphs(
        documents(spark, [*texts.items(), (0, texts[0]), (100, texts[100])])
    ).collect()
    assert (
        len(rows) == len(texts) + 2
        and [row.doc_id for row in rows if row.text != expected[row.doc_id]] == []
    )


def test_deduplicates_unspaced_lines_and_short_documents(spark):
    # Synthetic CJK text with no meaning.
    unspaced = "".join(chr(0x4E00 + 7 * i) for i in range(60))
    short = f"{prose(1, 6)}\n{prose(2, 5)}"
    padded = f"{' ' * 200}Next"
    originals = [f"{prose(3, 30)}\n{unspaced}\n{padded}", prose(4, 9), short, " \n"]
    duplicates = [
        f"{unspaced}\n{padded}\n{prose(5, 30)}",
        prose(4, 9),
        short,
        " \n",
        f"{prose(4, 9)}\n{prose(6, 30)}",
    ]
    docs = documents(spark, dict(enumerate([*originals, *duplicates, duplicates[-1]])))
    actual = collect_as_dict(remove_repeated_paragraphs(docs), "doc_id", "text")
    assert actual == dict(
        enumerate(
            [*originals, f"{padded}\n{prose(5, 30)}", "", "", *duplicates[3:], ""]
        )
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_paragraphs(documents(spark, [])).collect() == []
