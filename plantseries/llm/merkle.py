"""A dataset manifest stored as a persistent Merkle tree, where changing a row rehashes only its path to the root.

Each section of the dataset has a binary hash tree over its rows, and a top-level tree combines the sections' subroots.
Trees are stored in *tiers* of aligned blocks: a block is the subtree over ``2**block_levels`` consecutive nodes, and
its root is one node of the next tier. No task ever holds more than one block, regardless of section size.

Changing a leaf creates a *version* by path copying (Driscoll et al., "Making Data Structures Persistent", 1989). The
leaf's ancestors within its block are copied, and the change propagates through the upper tiers as a separate row. All
other nodes are shared with the stored tree, which is never rewritten.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantseries.operators.groups import with_row_number
from plantseries.operators.joins import join_lookup
from plantseries.session import repartition_for_parallelism
from plantseries.storage.scratch import materialize, materialize_with_metrics

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# A leaf's address: the name of its section's tree and its zero-based position in that tree.
ADDRESS_COLUMNS = ("tree", "place")

_PROOF_STEP_TYPE = "struct<before: string, after: string>"


def leaf_digest(fields: Sequence[Column | str]) -> Column:
    """Return the SHA-256 of a row, encoding each field as ``<byte length>:<text>``, or ``-`` if null."""
    return F.sha2(F.concat(*map(_length_prefix_field, fields)), 256)


def compute_path_digests(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the digests from leaf to root along a Merkle proof. Each step holds the left or right sibling."""

    def append_parent(path: Column, step: Column) -> Column:
        return F.array_append(path, _parent_digest(F.element_at(path, -1), step))

    return F.aggregate(proof, F.array(leaf).cast("array<string>"), append_parent)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root from a leaf and its proof. It matches the manifest root only for the recorded leaf."""
    return F.aggregate(proof, leaf, _parent_digest)


@dataclass(frozen=True)
class MerkleForest:
    """Any number of Merkle trees of any size. Each tier has one row per block: its ``tree``, index and ``levels``."""

    tiers: tuple[DataFrame, ...]
    block_levels: int

    @classmethod
    def grow(cls, leaves: DataFrame, block_levels: int) -> MerkleForest:
        """Build trees from materialized rows of ``ADDRESS_COLUMNS`` and ``leaf``. An unpaired node is hashed alone."""
        height = F.expr("if(max(place) = 0, 0, length(bin(max(place)))) as height")
        heights, metrics = materialize_with_metrics(
            leaves.groupBy("tree").agg(height), tallest=F.max("height")
        )
        nodes = join_lookup(
            leaves.selectExpr(*ADDRESS_COLUMNS, "leaf as digest"),
            heights,
            ["tree"],
            split_by=["place"],
        )
        tiers = []
        for _ in range(0, metrics["tallest"] or 1, block_levels):
            tiers.append(materialize(_blocks(nodes, block_levels)))
            nodes = _get_block_roots(tiers[-1], block_levels).filter("height > 0")
        return cls(tuple(tiers), block_levels)

    def roots(self) -> DataFrame:
        """Return each ``tree`` with its root ``digest``."""
        block_roots = reduce(
            DataFrame.union,
            [_get_block_roots(tier, self.block_levels) for tier in self.tiers],
        )
        return block_roots.filter("height <= 0").select("tree", "digest")

    def with_steps(self, df: DataFrame, tier_index: int) -> DataFrame:
        """Add one tier's proof ``steps`` to rows with ``ADDRESS_COLUMNS``. Steps are empty above a tree's root."""
        ancestor_index_sql = "shiftright(member, level)"
        paths = self.tiers[tier_index].selectExpr(
            "tree",
            f"""inline(transform(levels[0], (digest, member) -> named_struct(
                'node', shiftleft(block, {self.block_levels}) + member,
                'steps', transform(array_repeat(0, size(levels) - 1), (unused, level) -> if(
                    bit_get(member, level) = 1,
                    named_struct('before', levels[level][{ancestor_index_sql} - 1], 'after', ''),
                    named_struct('before', '', 'after', nvl(get(levels[level], {ancestor_index_sql} + 1), '')))))))""",
        )
        keyed = df.withColumn(
            "node", F.shiftright("place", tier_index * self.block_levels)
        )
        if tier_index == 0:
            return keyed.join(paths.hint("merge"), ["tree", "node"]).drop("node")
        # The join key can be skewed: a single upper-tier node can cover half of a section.
        joined = join_lookup(keyed, paths, ["tree", "node"], "left", split_by=["place"])
        return joined.withColumn(
            "steps", F.coalesce("steps", F.array().cast(f"array<{_PROOF_STEP_TYPE}>"))
        ).drop("node")

    def with_proofs(self, df: DataFrame) -> DataFrame:
        """Add each row's ``proof``: the steps from its leaf to the root of its tree."""
        df = df.withColumn("proof", F.array().cast(f"array<{_PROOF_STEP_TYPE}>"))
        for tier_index in range(len(self.tiers)):
            df = (
                self.with_steps(df, tier_index)
                .withColumn("proof", F.concat("proof", "steps"))
                .drop("steps")
            )
        return df


@dataclass(frozen=True)
class Manifest:
    """A dataset's ``entries`` (one per row), its ``sections`` with their subroots and trees, and the ``root``."""

    entries: DataFrame
    sections: DataFrame
    forest: MerkleForest
    root: str | None

    def proofs(self) -> DataFrame:
        """Return every entry with its ``subroot``, the ``root``, and the inclusion ``proof`` through both."""
        joined = join_lookup(
            self.forest.with_proofs(self.entries),
            self.sections,
            ["tree"],
            split_by=["place"],
        )
        proof_columns = {
            "root": F.lit(self.root).cast("string"),
            "proof": F.concat("proof", "steps"),
        }
        return joined.withColumns(proof_columns).drop("steps")

    def versions(self, changes: DataFrame) -> DataFrame:
        """Return one tree version per change, given as a row of ``ADDRESS_COLUMNS`` and the new ``leaf``.

        ``copied`` holds the new leaf and its ancestors from the bottom up, and ``root`` is its last element. The
        ancestors' other children are the stored nodes listed in the leaf's proof. Versions are independent of each
        other. Changes to addresses that are not in the manifest are dropped.
        """

        def extend_copied_path(df: DataFrame) -> DataFrame:
            ancestors = F.slice(
                compute_path_digests(F.element_at("copied", -1), "steps"),
                2,
                F.size("steps"),
            )
            return df.withColumn("copied", F.concat("copied", ancestors))

        df = changes.select(*ADDRESS_COLUMNS, F.array("leaf").alias("copied"))
        for tier_index in range(len(self.forest.tiers)):
            df = extend_copied_path(self.forest.with_steps(df, tier_index)).drop(
                "steps"
            )
        df = extend_copied_path(
            join_lookup(df, self.sections, ["tree"], split_by=["place"])
        )
        return df.select(
            *ADDRESS_COLUMNS, "copied", F.element_at("copied", -1).alias("root")
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[Column | str] = DOCUMENT_FIELDS,
    section: str = "lang",
    notes: Mapping[str, Column] | None = None,
    block_levels: int = 8,
) -> Manifest:
    """Hash the ``fields`` of every row into a leaf, and build the Merkle trees over the leaves.

    Each entry has ``doc_id``, ``section``, ``leaf``, ``ADDRESS_COLUMNS`` and the unhashed metadata columns in
    ``notes``. Leaves are sorted by ``doc_id`` and sections by their UTF-8 bytes, both ascending with nulls first. The
    leaf digest breaks ties between equal ids, and duplicate rows each get a leaf. A section with one leaf uses it as
    its subroot, and a dataset with one section uses its subroot as the root.

    Null and empty fields hash differently, text is hashed in full, and other columns are ignored. An empty table has
    no entries and a null root. ``block_levels`` bounds per-task memory and does not affect any digest.
    """
    if not 1 <= block_levels <= 16:
        raise ValueError("A block has from 1 to 16 levels.")
    section_name = F.col(section).cast("string")
    metadata_columns = [column.alias(name) for name, column in (notes or {}).items()]
    leaves = docs.select(
        "doc_id",
        section_name.alias("section"),
        leaf_digest(fields).alias("leaf"),
        *metadata_columns,
    )
    entries = _assign_leaf_positions(
        materialize(leaves.withColumn("tree", _length_prefix_field("section"))),
        ["doc_id", "leaf"],
    )
    forest = MerkleForest.grow(entries, block_levels)

    section_names = entries.filter("place = 0").select("tree", "section")
    subroots = (
        forest.roots()
        .join(section_names, "tree")
        .selectExpr("'' as tree", "section", "digest as leaf")
    )
    sections = _assign_leaf_positions(materialize(subroots), ["section"])
    top_tree = MerkleForest.grow(sections, block_levels)
    section_proofs = top_tree.with_proofs(sections).select(
        _length_prefix_field("section").alias("tree"),
        F.col("leaf").alias("subroot"),
        F.col("proof").alias("steps"),
    )
    root_row = top_tree.roots().first()
    return Manifest(
        entries, materialize(section_proofs), forest, root_row and root_row.digest
    )


def _length_prefix_field(field: Column | str) -> Column:
    text = (F.col(field) if isinstance(field, str) else field).cast("string")
    # Spark flattens directly nested concat calls, so a leaf's text is copied only once.
    prefix = F.coalesce(
        F.concat(F.octet_length(text).cast("string"), F.lit(":")), F.lit("-")
    )
    return F.concat(prefix, F.coalesce(text, F.lit("")))


def _parent_digest(child: Column, step: Column) -> Column:
    return F.sha2(F.concat(step["before"], child, step["after"]), 256)


def _assign_leaf_positions(leaves: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Assign each leaf a zero-based ``place`` and materialize the result.

    Duplicate rows are interchangeable, so they may be split across tasks.
    """
    salted = leaves.withColumn("copy", F.spark_partition_id().cast("string"))
    numbered = with_row_number(salted, ["tree"], [*order_by, "copy"], "place")
    return materialize(numbered.withColumn("place", F.col("place") - 1).drop("copy"))


def _blocks(nodes: DataFrame, block_levels: int) -> DataFrame:
    """Build the subtree over each aligned block of nodes. The nodes are ``height`` levels below their tree's root."""
    partitioned = repartition_for_parallelism(
        nodes.withColumn("block", F.shiftright("place", block_levels)), "tree", "block"
    )
    bottom = F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias(
        "bottom"
    )
    levels_sql = f"""
        aggregate(array_repeat(0, least(height, {block_levels})), cast(array(bottom) as array<array<string>>),
            (levels, unused) -> array_append(levels, transform(
                sequence(0, size(element_at(levels, -1)) - 1, 2),
                first -> sha2(array_join(slice(element_at(levels, -1), first + 1, 2), ''), 256)))) as levels"""
    return (
        partitioned.groupBy("tree", "block", "height")
        .agg(bottom)
        .selectExpr("tree", "block", "height", levels_sql)
    )


def _get_block_roots(blocks: DataFrame, block_levels: int) -> DataFrame:
    return blocks.selectExpr(
        "tree",
        "block as place",
        "element_at(levels, -1)[0] as digest",
        f"height - {block_levels} as height",
    )
