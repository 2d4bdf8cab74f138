"""Tests for filtering documents by document key with semi and anti joins."""

from plantseries.llm.corpus import (
    select_fingerprinted_texts,
    filter_by_document_key,
    exclude_documents,
)
from tests.builders import make_df, collect_sorted_rows

# The extra column names collide with the join's internal columns.
SCHEMA = "doc_id long, text string, key int, _word int"
REJECTED_ROWS = [(None, "a", 1, 1), (1, None, 2, None), (2, "a", 3, 3), (2, "a", 3, 3)]
RETAINED_ROWS = [
    (None, None, 4, 4),
    (2, "b", None, 5),
    (3, "a", 6, 6),
    (3, "a", 6, 6),
    (4, "long " * 50_000, 7, 7),
]


def test_filters_exactly_the_listed_documents_with_either_join_strategy(
    spark, any_size
):
    docs = make_df(spark, SCHEMA, REJECTED_ROWS + RETAINED_ROWS)
    rejected_df = select_fingerprinted_texts(make_df(spark, SCHEMA, REJECTED_ROWS))
    assert collect_sorted_rows(exclude_documents(docs, rejected_df)) == RETAINED_ROWS
    assert (
        collect_sorted_rows(
            filter_by_document_key(docs, rejected_df, "left_semi"), "row.*"
        )
        == REJECTED_ROWS
    )
    assert collect_sorted_rows(
        exclude_documents(docs, rejected_df.limit(0))
    ) == collect_sorted_rows(docs)
    assert collect_sorted_rows(exclude_documents(docs.limit(0), rejected_df)) == []
