import random
import re

import numpy as np
import pyarrow as pa
import pytest

from plantseries.llm import queries
from plantseries.llm.phrases import (
    PhraseAutomaton,
    WordStream,
    split_anchored_passages,
    find_recurring_phrases,
)
from plantseries.llm.repeated_passages import RepeatRules, remove_repeats
from plantseries.llm.statements import WORDS_LEFT_BY_REPEATS
from plantseries.session import SMALL_INPUT_BYTES
from tests.builders import configured
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    documents,
    replace_words,
    prose,
    run_sql,
    with_conflicting_columns,
)


def brute_force_deduplicate_passages(rows, window):
    tokenized = [
        (2**63 - 1 if n is None else n, re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for n, text in rows
    ]
    first_seen = {}
    for doc_order, words in sorted(tokenized):
        for start in range(len(words) - window + 1):
            first_seen.setdefault(" ".join(words[start : start + window]), doc_order)
    for (doc_id, _), (doc_order, words) in zip(rows, tokenized):
        keep_mask = np.ones(len(words), bool)
        for start in range(len(words) - window + 1):
            if first_seen[" ".join(words[start : start + window])] < doc_order:
                keep_mask[start : start + window] = False
        yield doc_id, " ".join(
            word for word, keep in zip(words, keep_mask) if keep
        ), len(words), int((~keep_mask).sum())


def assert_matches_brute_force(spark, rows, rules):
    result = remove_repeats(
        with_conflicting_columns(documents(spark, rows)), rules
    ).collect()
    actual = [(row.doc_id, row.text, row.n_words, row.n_removed) for row in result]
    assert sorted(actual, key=repr) == sorted(
        brute_force_deduplicate_passages(rows, rules.window), key=repr
    )
    return {row.doc_id: [tuple(span) for span in row.spans] for row in result}


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.deduplicated_texts(spark, data_dir),
        run_sql(WORDS_LEFT_BY_REPEATS, data_dir),
    )


@pytest.mark.parametrize(("crowd", "small_bytes"), [(2048, 8 << 20), (3, 0)])
def test_finds_overlapping_repeats_regardless_of_sharding_and_join_strategy(
    spark, crowd, small_bytes
):
    rng = random.Random(crowd)
    rows = [
        (n, " ".join(rng.choices(["a", "ab", "b"], k=rng.randint(0, 60))))
        for n in range(120)
    ]
    rows += [(200 + n, "a b " * length) for n, length in enumerate([3, 90, 4, 200])]
    with configured(spark, {SMALL_INPUT_BYTES: small_bytes}):
        assert_matches_brute_force(
            spark,
            rows,
            RepeatRules(window=8, anchor_words=4, shard_passages=16, crowd=crowd),
        )


def test_handles_edge_case_documents(spark):
    boilerplate = prose(1, 50, "bb")
    long_text = prose(2, 100_000)
    rows = [
        (1, f"{prose(3)} {boilerplate}"),
        (2, "\t" + boilerplate.replace(" ", " \r\n\x0b") + f"\x0c{prose(4)}"),
        (3, boilerplate.rpartition(" ")[0]),
        (4, boilerplate.upper()),
        (5, boilerplate.replace(" ", "\xa0", 1) + " more"),
        (6, f"{prose(5)} {prose(5)}"),
        (7, None),
        (8, " "),
        (9, long_text),
        (10, replace_words(long_text, [20, 60_000])),
        *[(11, f"{prose(6)} x{boilerplate} {boilerplate}")] * 2,
        (11, prose(6)),
        (None, prose(6)),
    ]
    spans = assert_matches_brute_force(spark, rows, RepeatRules())
    assert [spans[n] for n in (1, 2, 3, 6, None)] == [[], [(0, 50)], [], [], [(0, 120)]]
    assert spans[10] == [(21, 60_000), (60_001, 100_000)]
    assert remove_repeats(documents(spark, [])).count() == 0


def test_passages_cover_each_window_once_with_bounded_length():
    words = WordStream(pa.array([prose(1, 500), "", "so " * 500, prose(2, 49)]))
    _, _, starts, ends = split_anchored_passages(words, 50, 12)
    assert [
        pos for start, end in zip(starts, ends) for pos in range(start, end - 49)
    ] == list(words.windows(50)[1])
    assert (ends - starts).max() == 88


def test_phrases_split_where_document_set_changes_and_match_whole_words():
    words = WordStream(pa.array(["a b c d e f", "x a b c d e", "c d e y"]))
    doc_order = np.array([1, 2, 3])
    starts, ends, origins = find_recurring_phrases(words, 2, doc_order, doc_order)
    assert (words.spell(starts, ends), list(origins)) == ([b"a b c", b"c d e"], [1, 1])
    matches = PhraseAutomaton([b"a b c", b"c d e"]).find(
        WordStream(pa.array(["aa b c a b c d e a b cc"]))
    )
    assert [list(column) for column in matches] == [[0, 1], [6, 8]]
