"""Remove long passages that occur in an earlier document, using sharded Aho-Corasick automata.

1. Split each document into short overlapping passages, each with an *anchor* hash shared by all copies of its windows.
   Only the anchors are shuffled. A passage whose anchor occurs in no other document cannot contain a repeat.
2. Deduplicate the remaining passages and shard them by anchor. Each shard verifies which phrases actually recur,
   compiles them into an automaton, and scans its passages with it.
3. Join the matches back to every document that contains the passage.

The anchor identifies the only shard that can match a passage, which avoids scanning each text once per shard or
broadcasting automata. Hashes only generate candidates: words are removed only where an automaton finds an exact match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantseries.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    map_column,
    counts_to_offsets,
    pieces,
)
from plantseries.llm.corpus import fingerprint, null_to_empty
from plantseries.llm.phrases import (
    PhraseAutomaton,
    WordStream,
    split_anchored_passages,
    find_recurring_phrases,
)
from plantseries.operators.joins import join_lookup, join_sparse
from plantseries.session import repartition_for_parallelism
from plantseries.storage.scratch import materialize

# "turn" is the document's sort order (its id); "variant" is a hash that distinguishes texts with the same id.
_DOCUMENT_KEYS = ["turn", "variant"]
_MAX_DOCUMENT_ORDER = (1 << 63) - 1
_COMBINE_BUFFER_BYTES = 16 << 20


@dataclass(frozen=True)
class RepeatRules:
    """Settings for detecting repeats of ``window`` words. The other fields only limit per-task work, not results.

    Anchors are computed from n-grams of ``anchor_words`` words. A shard holds about ``shard_passages`` distinct
    passages. If more than ``crowd`` share an anchor (e.g. around common boilerplate), each window is its own anchor.
    """

    window: int = 50
    anchor_words: int = 12
    shard_passages: int = 2048
    crowd: int = 2048

    def __post_init__(self):
        if (
            not 1 <= self.anchor_words <= self.window
            or min(self.shard_passages, self.crowd) < 1
        ):
            raise ValueError(
                "All sizes must be positive, and an anchor cannot be longer than a window."
            )


def find_repeats(docs: DataFrame, rules: RepeatRules = RepeatRules()) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` with the ``spans`` repeated from documents with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. A span is the zero-based, half-open word
    range from ``first`` to ``end``. Spans are sorted, never overlap or touch, and cover exactly the windows that occur
    in an earlier document, whether or not they are also repeats there.

    Null text is treated as empty, texts shorter than a window have no repeats, and long texts are not truncated.
    Repeats within one text or between rows with the same id are ignored. A null id counts as the largest possible id.
    Returns one row per input row, regardless of other columns. Empty input gives an empty result.
    """
    text = null_to_empty("text")
    doc_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOCUMENT_ORDER))
    texts = docs.select(
        "doc_id",
        doc_order.alias("turn"),
        F.xxhash64(text).alias("variant"),
        text.alias("text"),
    )
    passages = _find_candidate_passages(
        texts.select(*_DOCUMENT_KEYS, F.lit(0).cast("long").alias("offset"), "text"),
        rules,
    )
    matches = materialize(_match_recurring_phrases(passages, rules))

    doc_matches = join_lookup(
        passages.select(*_DOCUMENT_KEYS, "offset", "passage"),
        matches,
        ["passage"],
        split_by=_DOCUMENT_KEYS,
    )
    repeats = doc_matches.selectExpr(
        *_DOCUMENT_KEYS,
        "offset",
        "inline(filter(matches, match -> match.origin < turn))",
    )
    spans = _merge_spans(
        repeats.selectExpr(
            *_DOCUMENT_KEYS, "offset + first as first", "offset + end as end"
        )
    )
    texts_with_spans = join_sparse(texts, materialize(spans), _DOCUMENT_KEYS, "left")
    return texts_with_spans.select(
        "doc_id", "text", F.coalesce("spans", F.array()).alias("spans")
    )


def remove_repeats(docs: DataFrame, rules: RepeatRules = RepeatRules()) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, and add ``n_words`` and ``n_removed``.

    The remaining words are joined by single spaces.
    """

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in pieces(batches, "text"):
            words = WordStream(chunk["text"])
            spans = chunk["spans"]
            doc_offsets = words.offsets[pc.list_parent_indices(spans).to_numpy()]
            coverage_deltas = np.zeros(len(words.starts), np.int8)
            for boundary, delta in zip(spans.flatten().flatten(), (1, -1)):
                coverage_deltas[doc_offsets + boundary.to_numpy()] += delta
            keep_mask = coverage_deltas.cumsum()[:-1] == 0
            lengths = np.diff(words.starts)
            buffers = (
                counts_to_offsets(lengths * keep_mask)[words.offsets],
                words.stream[np.repeat(keep_mask, lengths)],
            )
            remaining_text = pa.Array.from_buffers(
                pa.large_string(), chunk.num_rows, [None, *map(pa.py_buffer, buffers)]
            )
            n_removed = np.diff(counts_to_offsets(~keep_mask)[words.offsets])
            yield chunk["doc_id"], pc.ascii_rtrim(
                remaining_text, " "
            ), spans, words.counts, n_removed

    schema = "doc_id long, text string, spans array<struct<first: long, end: long>>, n_words long, n_removed long"
    return map_batches(find_repeats(docs, rules), remove_spans, schema)


def _find_candidate_passages(texts: DataFrame, rules: RepeatRules) -> DataFrame:
    """Return all passages that may contain a repeat, re-anchoring those with hot anchors to limit skew."""
    passages = _find_shared_anchor_passages(texts, rules.window, rules.anchor_words)
    passage_counts = passages.groupBy("anchor").agg(
        F.count_distinct("passage").alias("n")
    )
    hot_anchors = materialize(passage_counts.filter(F.col("n") > rules.crowd))
    if hot_anchors.isEmpty():
        return passages
    flagged = join_lookup(
        passages, hot_anchors, ["anchor"], "left", split_by=_DOCUMENT_KEYS
    )
    hot_passages = materialize(flagged.filter("n is not null").select(texts.columns))
    return (
        flagged.filter("n is null")
        .drop("n")
        .unionByName(
            _find_shared_anchor_passages(hot_passages, rules.window, rules.window)
        )
    )


def _find_shared_anchor_passages(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return passages whose anchor occurs in another document. Input rows are segments starting at word ``offset``."""
    segment_keys = [*_DOCUMENT_KEYS, "offset"]

    def compute_anchors(chunk: pa.Array) -> Columns:
        parent_indices, anchors, _, _ = split_anchored_passages(
            WordStream(chunk), window, anchor_words
        )
        return [
            to_list_array(
                anchors, np.searchsorted(parent_indices, np.arange(len(chunk) + 1))
            )
        ]

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in pieces(batches, "text"):
            words = WordStream(chunk["text"])
            parent_indices, anchors, starts, ends = split_anchored_passages(
                words, window, anchor_words
            )
            rows = pc.list_parent_indices(chunk["wanted"]).to_numpy()
            selected = (
                np.searchsorted(parent_indices, rows)
                + chunk["wanted"].flatten().to_numpy()
            )
            offsets = (
                chunk["offset"].to_numpy()[rows]
                + starts[selected]
                - words.offsets[rows]
            )
            passage_texts = words.spell(starts[selected], ends[selected])
            yield *chunk.select(_DOCUMENT_KEYS).take(rows).columns, offsets, anchors[
                selected
            ], passage_texts

    anchor_lists = materialize(
        map_column(texts, "text", compute_anchors, "anchors array<long>")
    )
    anchors = anchor_lists.select(
        *segment_keys, F.posexplode("anchors").alias("number", "anchor")
    )
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(F.expr("min(turn) < max(turn) as is_shared"))
        .filter("is_shared")
    )
    hits = join_lookup(
        anchors,
        materialize(shared_anchors.select("anchor")),
        ["anchor"],
        "left_semi",
        split_by=segment_keys,
    )
    passage_indices = materialize(
        hits.groupBy(segment_keys).agg(
            F.sort_array(F.collect_list("number")).alias("wanted")
        )
    )
    schema = "turn long, variant long, offset long, anchor long, text string"
    passages = map_batches(
        join_sparse(texts, passage_indices, segment_keys), extract_passages, schema
    )
    return materialize(passages.withColumn("passage", fingerprint()))


def _match_recurring_phrases(passages: DataFrame, rules: RepeatRules) -> DataFrame:
    """Find the recurring phrases in each distinct ``passage``, with each phrase's earliest document as ``origin``."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            groups = batch["members"]
            shard_ids = groups.offsets.to_numpy()[:-1] // rules.shard_passages
            for _, start, count in zip(
                *np.unique(shard_ids, return_index=True, return_counts=True)
            ):
                yield _search_shard(
                    *groups.slice(start, count).flatten().flatten(), rules.window
                )

    preaggregated = map_batches(
        passages.selectExpr("anchor", "text", "turn as earliest", "turn as latest"),
        _combine_duplicates,
        "anchor long, text string, earliest long, latest long",
    )
    by_passage = repartition_for_parallelism(preaggregated, "anchor").groupBy(
        "anchor", "text"
    )
    distinct_passages = by_passage.agg(
        F.min("earliest").alias("earliest"), F.max("latest").alias("latest")
    )
    passage_struct = F.struct(
        fingerprint().alias("passage"), "text", "earliest", "latest"
    )
    groups = (
        distinct_passages.groupBy("anchor")
        .agg(F.collect_list(passage_struct).alias("members"))
        .select("members")
    )
    schema = (
        "passage binary, matches array<struct<first: long, end: long, origin: long>>"
    )
    return map_batches(groups, search_shards, schema).filter("size(matches) > 0")


def _combine_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Combine duplicate passages map-side. Spark's built-in partial aggregation would require an extra shuffle."""

    def aggregate_buffer(buffer: list[pa.RecordBatch]) -> Iterator[Columns]:
        groups = pa.Table.from_batches(buffer).group_by(
            ["anchor", "text"], use_threads=False
        )
        table = groups.aggregate([("earliest", "min"), ("latest", "max")])
        return (
            batch.columns
            for batch in table.select(
                ["anchor", "text", "earliest_min", "latest_max"]
            ).to_batches()
        )

    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _COMBINE_BUFFER_BYTES:
            yield from aggregate_buffer(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from aggregate_buffer(buffer)


def _search_shard(
    passage_ids: pa.Array,
    texts: pa.Array,
    earliest: pa.Array,
    latest: pa.Array,
    window: int,
) -> Columns:
    words = WordStream(texts)
    phrase_starts, phrase_ends, origins = find_recurring_phrases(
        words, window, earliest.to_numpy(), latest.to_numpy()
    )
    phrase_ids, ends = PhraseAutomaton(words.spell(phrase_starts, phrase_ends)).find(
        words
    )

    parent_indices = np.searchsorted(words.offsets, ends) - 1
    ends = ends - words.offsets[parent_indices]
    starts = ends - (phrase_ends - phrase_starts)[phrase_ids]
    in_bounds = starts >= 0
    matches = pa.StructArray.from_arrays(
        [starts, ends, origins[phrase_ids]], ["first", "end", "origin"]
    )
    return passage_ids, to_list_array(
        matches.filter(in_bounds),
        np.searchsorted(parent_indices[in_bounds], np.arange(len(texts) + 1)),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into one sorted ``spans`` array per document."""
    window_spec = Window.partitionBy(_DOCUMENT_KEYS).orderBy("first")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("first") > max_previous_end)
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy(*_DOCUMENT_KEYS, "run")
        .agg(
            F.struct(F.min("first").alias("first"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(_DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
