"""Main text extraction for web pages, based on comparing pages from the same host.

The token streams of a host's pages are concatenated, and a suffix array finds the long token runs (n-grams) shared by
distinct pages. A block's *page frequency* is the number of pages that share most of it. Blocks that are more frequent
than their page's main content are removed as boilerplate, and unique runs are kept.

A large host is split into shards, each with its own suffix array, and their counts are summed. A run that occurs on
most pages of the host must occur on most pages of some shard (Savasere et al., 1995), so the per-shard templates are
the only candidates that all shards have to count. Results are independent of the sharding, and pages are parsed and
shuffled once.

Repetition alone cannot distinguish user comments from the article, nor handle single-page hosts, so the markup is
used as well: it excludes unique non-content elements, and inside a declared article only the site template is removed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import compress, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from plantseries.llm.batches import (
    Columns,
    map_column,
    counts_to_offsets,
    counts_to_parent_indices,
    build_output_schema,
)
from plantseries.llm.corpus import null_to_empty
from plantseries.llm.expressions import url_host
from plantseries.llm.markup import ARTICLE, UNMARKED, extract_text_blocks
from plantseries.llm.suffix_array import max_over_covering_ngrams, count_pages_per_ngram
from plantseries.llm.words import NON_SPACE, HashedWords, combine_hashes
from plantseries.operators.joins import join_lookup
from plantseries.session import task_count

_SHARD_KEYS = ("host", "shard")


@dataclass(frozen=True)
class BoilerplateRules:
    """Settings for boilerplate detection and sharding.

    A repeated run is a sequence of at least ``min_run`` words shared by two pages. A block is part of the site
    template if it occurs on at least ``template_share`` of the pages. Inside a declared article it must also occur on
    at least ``template_pages`` pages. Repeated runs below the template threshold only affect plain pages (those that
    declare no article), and are counted among those pages.

    Each host is hash-partitioned into shards of about ``shard_pages`` pages and at most about ``shard_bytes`` of HTML.
    These two settings bound task memory and do not affect results.
    """

    min_run: int = 6
    template_share: float = 0.6
    template_pages: int = 8
    shard_pages: int = 256
    shard_bytes: int = 4 << 20


def extract_main_text(
    pages: DataFrame,
    rules: BoilerplateRules = BoilerplateRules(),
    carried: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Extract the main ``text`` (one block per line) and its ``n_chars`` from ``page_id``, ``url``, ``html`` rows.

    ``n_blocks`` counts the page's visible blocks, and ``n_repeated`` the repeated ones, whether or not the markup also
    excludes them. An article duplicated across pages is kept on each of them, as is any block with the same page
    frequency as its page's main content. Columns in ``carried`` are passed through to the output.

    Null or empty HTML produces empty text, and malformed markup is parsed on a best-effort basis. Pages without a host
    form one group. Each input row produces exactly one output row, regardless of its id, length or other columns, and
    empty input produces empty output.
    """
    row = F.struct(
        "page_id",
        "url",
        *[value.alias(name) for name, value in (carried or {}).items()],
    ).alias("row")
    with_host = pages.select(
        row, url_host("url").alias("host"), null_to_empty("html").alias("html")
    )
    shards_needed = F.greatest(
        F.count("*") / rules.shard_pages,
        F.sum(F.octet_length("html")) / rules.shard_bytes,
    )
    host_sizes = with_host.groupBy("host").agg(
        F.ceil(shards_needed).alias("shards"), F.count("*").alias("host_pages")
    )
    with_sizes = join_lookup(
        with_host, host_sizes.filter("shards > 1"), ["host"], "left", split_by=["row"]
    )
    sharded = with_sizes.withColumn(
        "shard", F.pmod(F.xxhash64("row", "html"), F.coalesce("shards", F.lit(1)))
    )
    parsed = map_column(sharded, "html", _parse_pages, "blocks string, zones binary")

    def group_by_shard(df: DataFrame) -> GroupedData:
        # toDF assigns fresh column ids on each call, while all uses of the pages still share one shuffle.
        return (
            df.repartition(task_count(parsed), *_SHARD_KEYS)
            .toDF(*df.columns)
            .groupBy(*_SHARD_KEYS)
        )

    local_candidates = group_by_shard(parsed).applyInArrow(
        lambda group: _find_template_candidates(group, rules),
        "host string, shards long, run long",
    )
    candidates = local_candidates.distinct().selectExpr(
        "host", "explode(sequence(0L, shards - 1)) as shard", "run"
    )
    counts = (
        group_by_shard(parsed)
        .cogroup(group_by_shard(candidates))
        .applyInArrow(
            lambda group, runs: _count_page_frequencies(group, runs, rules),
            "host string, shard long, run long, n_all long, n_plain long",
        )
    )
    # Window partitions stay small: each run has at most two rows per shard.
    totals = {
        name: F.sum(name).over(Window.partitionBy("host", "run"))
        for name in ("n_all", "n_plain")
    }
    repeated_runs = counts.withColumns(totals).filter("greatest(n_all, n_plain) > 1")
    schema = build_output_schema(
        with_host, ["row"], "text string, n_chars long, n_blocks long, n_repeated long"
    )
    extracted = (
        group_by_shard(parsed)
        .cogroup(group_by_shard(repeated_runs))
        .applyInArrow(
            lambda group, runs: _remove_boilerplate(group, runs, rules), schema
        )
    )
    return extracted.selectExpr("row.*", "* except (row)")


class _Shard:
    """A subset of one host's pages as a token stream. ``runs`` holds n-gram hashes and ``firsts`` their offsets."""

    def __init__(self, pages: pa.Table, min_run: int):
        self.blocks = [
            block
            for text in pages["blocks"].to_pylist()
            if text
            for block in text.split("\n")
        ]
        self.zones = np.frombuffer(b"".join(pages["zones"].to_pylist()), np.uint8)
        self.bounds = counts_to_offsets(pc.binary_length(pages["zones"]).to_numpy())
        self.words = HashedWords(self.blocks, NON_SPACE)
        self._min_run = min_run
        self._lengths = np.diff(self.words.offsets[self.bounds])
        self._is_plain = np.array(
            [ARTICLE not in zones for zones in pages["zones"].to_pylist()]
        )

        tokens = self.words.hashes
        page_indices = counts_to_parent_indices(self._lengths)
        n_runs = max(len(tokens) - min_run + 1, 0)
        self.firsts = np.flatnonzero(
            page_indices[:n_runs] == page_indices[min_run - 1 :]
        )
        self.owners = page_indices[self.firsts]
        self.runs = combine_hashes(
            [tokens[shift : shift + n_runs] for shift in range(min_run)]
        )[self.firsts].view(np.int64)

    def pages_per_run(self) -> np.ndarray:
        """Return each run's page frequency within this shard."""
        return count_pages_per_ngram(self.words.hashes, self._lengths, self._min_run)[
            self.firsts
        ]

    def plain_pages_per_run(self) -> np.ndarray:
        """Return each run's page frequency among pages that declare no article, or 0 for runs on other pages."""
        is_plain = np.repeat(self._is_plain, self._lengths)
        page_freqs = np.zeros(len(self.words.hashes), np.int64)
        page_freqs[is_plain] = count_pages_per_ngram(
            self.words.hashes[is_plain], self._lengths[self._is_plain], self._min_run
        )
        return page_freqs[self.firsts]

    def host_counts(self, totals: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Look up each run's host-wide frequency over all pages and over plain pages; 0 if absent from ``totals``."""
        run_totals = totals.select(["n_all", "n_plain"]).take(
            pc.index_in(pa.array(self.runs), totals["run"])
        )
        n_all, n_plain = (
            column.fill_null(0).to_numpy() for column in run_totals.columns
        )
        return n_all, n_plain * self._is_plain[self.owners]


def _parse_pages(pages: pa.Array) -> Columns:
    parsed = [extract_text_blocks(html) for html in pages.to_pylist()]
    return ["\n".join(blocks) for blocks, _ in parsed], [
        bytes(zones) for _, zones in parsed
    ]


def _is_whole_host(pages: pa.Table) -> bool:
    return not pages["shards"][0].is_valid


def _build_shard_table(
    pages: pa.Table, keys: list[str], **columns: np.ndarray
) -> pa.Table:
    repeated_keys = pages.select(keys).take(np.zeros(len(columns["run"]), np.int64))
    value_arrays = [pa.array(values, pa.int64()) for values in columns.values()]
    return pa.table([*repeated_keys.columns, *value_arrays], [*keys, *columns])


def _find_template_candidates(pages: pa.Table, rules: BoilerplateRules) -> pa.Table:
    """Return the runs that meet the template threshold within this shard."""
    runs = []
    if not _is_whole_host(pages):
        shard = _Shard(pages, rules.min_run)
        runs = np.unique(
            shard.runs[shard.pages_per_run() >= int(rules.template_share * len(pages))]
        )
    return _build_shard_table(pages, ["host", "shards"], run=runs)


def _count_page_frequencies(
    pages: pa.Table, candidates: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    """Count this shard's page frequencies: over all pages for candidates, and over plain pages for their runs."""
    if not len(pages) or _is_whole_host(pages):
        return _build_shard_table(
            pages, list(_SHARD_KEYS), run=[], n_all=[], n_plain=[]
        )
    shard = _Shard(pages, rules.min_run)
    is_candidate = pc.is_in(pa.array(shard.runs), candidates["run"])
    occurrences = pa.table({"run": shard.runs, "page": shard.owners}).filter(
        is_candidate
    )
    candidate_counts = occurrences.group_by("run", use_threads=False).aggregate(
        [("page", "count_distinct")]
    )
    n_plain = shard.plain_pages_per_run()
    plain_runs, first_indices = np.unique(shard.runs[n_plain > 0], return_index=True)
    return _build_shard_table(
        pages,
        list(_SHARD_KEYS),
        run=np.concatenate((candidate_counts["run"].to_numpy(), plain_runs)),
        n_all=np.pad(
            candidate_counts["page_count_distinct"].to_numpy(), (0, len(plain_runs))
        ),
        n_plain=np.pad(n_plain[n_plain > 0][first_indices], (len(candidate_counts), 0)),
    )


def _remove_boilerplate(
    pages: pa.Table, totals: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    shard = _Shard(pages, rules.min_run)
    if _is_whole_host(pages):
        n_all = shard.pages_per_run()
        n_plain = shard.plain_pages_per_run()
    else:
        n_all, n_plain = shard.host_counts(totals)
    template_threshold = max(
        rules.template_share * (pages["host_pages"][0].as_py() or len(pages)), 2
    )
    run_freqs = np.ones(len(shard.words.hashes), np.int64)
    run_freqs[shard.firsts] = np.where(
        n_all >= template_threshold, n_all, np.maximum(n_plain, 1)
    )
    block_freqs = _block_medians(
        max_over_covering_ngrams(run_freqs, rules.min_run), shard.words
    )
    zones = shard.zones
    in_template = block_freqs >= template_threshold
    lengths = shard.words.counts

    texts, n_repeated = [], []
    for page in starmap(slice, pairwise(shard.bounds)):
        is_eligible, is_repeated = _judge(
            zones[page], block_freqs[page], in_template[page], lengths[page], rules
        )
        texts.append(
            "\n".join(compress(shard.blocks[page], is_eligible & ~is_repeated))
        )
        n_repeated.append(is_repeated.sum())
    counts = {
        "n_chars": [len(text) for text in texts],
        "n_blocks": np.diff(shard.bounds),
        "n_repeated": n_repeated,
    }
    return pa.table({"row": pages["row"], "text": texts, **counts})


def _block_medians(token_values: np.ndarray, words: HashedWords) -> np.ndarray:
    scale = token_values.max(initial=0) + 1
    return (
        np.sort(words.owners * scale + token_values)[
            words.offsets[:-1] + (words.counts - 1) // 2
        ]
        % scale
    )


def _judge(
    zones: np.ndarray,
    block_freqs: np.ndarray,
    in_template: np.ndarray,
    lengths: np.ndarray,
    rules: BoilerplateRules,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over a page's blocks: those the markup allows as main text, and those that are boilerplate."""
    in_article = zones == ARTICLE
    is_eligible = in_article if in_article.any() else zones == UNMARKED
    # The main content has a page frequency above 1 when it is duplicated on other pages.
    is_content = in_article if in_article.any() else is_eligible & ~in_template
    min_freq = block_freqs[is_eligible].min(initial=block_freqs.max(initial=1))
    content_freq = (
        _weighted_median(block_freqs[is_content], lengths[is_content])
        if is_content.any()
        else min_freq
    )
    is_protected = in_article & ~(in_template & (block_freqs >= rules.template_pages))
    return is_eligible, (block_freqs >= 2 * content_freq) & ~is_protected


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> int:
    order = values.argsort()
    cumulative_weights = weights[order].cumsum()
    return values[order[cumulative_weights.searchsorted(cumulative_weights[-1] / 2)]]
