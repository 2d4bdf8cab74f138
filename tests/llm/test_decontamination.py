import random
import re

import numpy as np

from plantseries.llm import queries
from plantseries.llm.corpus import TABLE_SCHEMAS
from plantseries.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
    smith_waterman,
    find_unsearchable_items,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.builders import (
    collect_by_id,
    documents,
    replace_words,
    prose,
    stored,
    with_conflicting_columns,
)

ITEM = prose(1, 40, "bb")
LONG_ITEM = prose(2, 700, "bb")


def benchmark(spark, rows):
    return make_df(spark, TABLE_SCHEMAS["benchmark"], list(rows))


def compute_best_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal = scores[i, j] + (2 if item_token == passage_token else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


def test_smith_waterman_matches_full_matrix_reference():
    rng = np.random.default_rng(5)
    for _ in range(200):
        item = rng.integers(0, 5, rng.integers(1, 15))
        passage = rng.integers(0, 6, rng.integers(1, 30))
        score, start, end = smith_waterman(item, passage)
        assert (
            score
            == compute_best_alignment_score(item, passage)
            == compute_best_alignment_score(item, passage[start:end])
        )


def test_query_flags_verbatim_items_but_not_unrelated_documents(spark, data_dir):
    def extract_ngrams(text, n):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[start : start + n]) for start in range(len(words) - n + 1)}

    item_ngrams = {
        n: set().union(
            *(extract_ngrams(item["text"], n) for item in stored(data_dir, "benchmark"))
        )
        for n in (3, 13)
    }
    result = collect_by_id(queries.benchmark_leaks(spark, data_dir))
    docs = stored(data_dir, "documents")
    flagged_ids = {doc_id for doc_id, row in result.items() if row.contaminated}
    overlapping_ids = {
        n: {
            doc["doc_id"]
            for doc in docs
            if extract_ngrams(doc["text"], n) & item_ngrams[n]
        }
        for n in item_ngrams
    }
    assert len(result) == len(docs)
    assert set() < overlapping_ids[13] <= flagged_ids <= overlapping_ids[3]


def test_detects_edited_copies_and_reports_spans(spark, any_size):
    words = ITEM.split()
    # Deliberately perturbed copies of a synthetic benchmark item.
    copies = {
        1: ITEM,
        2: ITEM.upper().replace(" ", ",\n"),
        3: replace_words(ITEM, range(3, 39, 4)),
        4: " ".join(word for i, word in enumerate(words) if i % 6 != 4),
        5: " ".join(
            f"{word} so" if i % 5 == 2 else word for i, word in enumerate(words)
        ),
        6: " ".join(words[10:23]),
        7: replace_words(LONG_ITEM, range(5, 690, 9)),
    }
    negatives = {
        8: " ".join(words[:7]),
        9: " ".join(random.Random(1).sample(words, 40)),
        10: "",
    }
    texts = {
        i: f"😀 {prose(i, 3000)} {text} {prose(-i)}"
        for i, text in (copies | negatives).items()
    }
    leaks = collect_by_id(
        find_leaks(
            documents(spark, texts.items()),
            benchmark(spark, [(1, ITEM), (2, LONG_ITEM)]),
        )
    )
    assert {
        doc_id: texts[doc_id][row.span_start : row.span_end]
        for doc_id, row in leaks.items()
    } == copies
    assert [leaks[doc_id].similarity for doc_id in (1, 2, 3)] == [
        1.0,
        1.0,
        (2 * 31 - 9) / 80,
    ]


def test_detects_item_when_every_document_is_a_copy(spark):
    docs = documents(spark, [(doc_id, ITEM) for doc_id in range(300)])
    assert (
        flag_contamination(docs, benchmark(spark, [(1, ITEM)]))
        .filter("contaminated")
        .count()
        == 300
    )


def test_ignores_shared_instructions_and_detects_short_and_cjk_items(spark):
    instruction = prose(7, 14, "bb")
    question = "下列哪一个城市位于长江的入海口附近"
    items = [(n, f"{instruction} {prose(100 + n, 20, 'bb')}") for n in range(100)]
    items += [
        (200, f"{instruction} why so"),
        (201, question),
        (202, "Quagga zebroid"),
        (203, "ka"),
        (204, "?"),
    ]
    texts = {n: instruction for n in range(100)}
    texts |= {
        100: items[5][1],
        101: prose(106, 20, "bb"),
        102: items[100][1],
        103: f"问：{question}？",
    }
    texts |= {104: "quagga, zebroid", 105: "quagga why so"}
    docs = documents(
        spark, [(n, f"{prose(n)} {text} {prose(-n)}") for n, text in texts.items()]
    )
    leaks = collect_sorted_rows(
        find_leaks(docs, benchmark(spark, items)), "doc_id", "item_id", "similarity"
    )
    assert leaks == [
        (100, 5, 1),
        (101, 6, 1),
        (102, 200, 1),
        (103, 201, 1),
        (104, 202, 1),
    ]
    assert collect_sorted_rows(
        find_unsearchable_items(docs, benchmark(spark, items))
    ) == [203, 204]


def test_seeded_search_has_90_percent_recall_against_all_pairs_alignment(spark):
    rng = random.Random(8)
    items = {n: prose(300 + n, 40) for n in range(15)}
    copies = [
        replace_words(items[n % 15], rng.sample(range(40), rng.randint(2, 20)))
        for n in range(120)
    ]
    texts = {n: f"{prose(n, 30)} {copy}" for n, copy in enumerate(copies)}
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if smith_waterman(np.array(item.split()), np.array(text.split()))[0] >= 26
    }
    leaks = find_leaks(documents(spark, texts.items()), benchmark(spark, items.items()))
    actual = set(collect_sorted_rows(leaks, "doc_id", "item_id"))
    assert actual <= expected and len(actual) >= 0.9 * len(expected) > 80


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, prose(3)),
        (3, prose(4)),
        (None, ITEM),
        (3, ITEM),
        (3, ITEM),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (4, f"{prose(5, 300_000)} {ITEM}")])
    )
    items = benchmark(
        spark,
        [
            (1, ITEM),
            (1, ITEM),
            (2, ITEM),
            (None, ITEM),
            (3, None),
            (4, ""),
            (5, "ka lo"),
        ],
    )
    flags = flag_contamination(docs, items).collect()
    expected = [(False, 0, None)] * 4 + [(True, 3, 2)] * 4
    assert (
        sorted((row.contaminated, row.n_items, row.item_id) for row in flags)
        == expected
    )
    assert drop_contaminated(docs, items).collect() == docs.collect()[:4]


def test_handles_empty_tables(spark):
    assert (
        flag_contamination(documents(spark, []), benchmark(spark, [(1, ITEM)])).count()
        == 0
    )
    assert (
        drop_contaminated(documents(spark, [(1, ITEM)]), benchmark(spark, [])).count()
        == 1
    )
