import hashlib
import zlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from plantseries.llm import queries
from plantseries.llm.corpus import TABLE_SCHEMAS
from plantseries.llm.merkle import (
    ADDRESS_COLUMNS,
    DOCUMENT_FIELDS,
    build_manifest,
    folded_root,
)
from plantseries.session import SMALL_INPUT_BYTES
from tests.builders import configured, make_df
from tests.llm.builders import documents, prose, stored, with_conflicting_columns


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(doc):
    values = [doc.get(field) for field in DOCUMENT_FIELDS]
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(leaves):
    """Return the root hash and each leaf's path to it, as a (sibling group, index in group) pair per level."""
    nodes, paths, level = list(leaves), [[] for _ in leaves], 0
    while len(nodes) > 1:
        groups = [nodes[start : start + 2] for start in range(0, len(nodes), 2)]
        for leaf_index, path in enumerate(paths):
            path.append((groups[leaf_index >> level + 1], leaf_index >> level & 1))
        nodes, level = [digest(*group) for group in groups], level + 1
    return nodes[0], paths


def compute_expected_audit(docs):
    def partition_key(doc):
        return doc.get("lang") is not None, (doc.get("lang") or "").encode()

    sorted_docs = sorted(
        docs,
        key=lambda doc: (
            partition_key(doc),
            doc["doc_id"] is not None,
            doc["doc_id"],
            compute_leaf_hash(doc),
        ),
    )
    partitions = [list(members) for _, members in groupby(sorted_docs, partition_key)]
    trees = [
        build_merkle_tree([compute_leaf_hash(doc) for doc in members])
        for members in partitions
    ]
    root, upper_paths = build_merkle_tree([subroot for subroot, _ in trees])
    for members, (subroot, paths), upper_path in zip(partitions, trees, upper_paths):
        for doc, path in zip(members, paths):
            is_tampered = (
                doc["doc_id"] is not None and zlib.crc32(b"%d" % doc["doc_id"]) % 7 == 0
            )
            is_changed = is_tampered and doc.get("n_chars") is not None
            computed_hash = compute_leaf_hash(
                doc | {"n_chars": doc["n_chars"] + 1} if is_changed else doc
            )
            for group, index in path + upper_path:
                computed_hash = digest(
                    *group[:index], computed_hash, *group[index + 1 :]
                )
            proof = digest(
                *(
                    node
                    for group, index in path + upper_path
                    for node in group[:index] + group[index + 1 :]
                )
            )
            yield doc["doc_id"], compute_leaf_hash(
                doc
            ), subroot, root, proof, computed_hash, computed_hash == root


def assert_audit_matches_reference(spark, data_dir, docs):
    result = [tuple(row) for row in queries.manifest_audit(spark, data_dir).collect()]
    assert sorted(result, key=repr) == sorted(compute_expected_audit(docs), key=repr)
    assert {row[-1] for row in result} == {True, False}


def test_query_matches_in_memory_merkle_tree(spark, data_dir):
    assert_audit_matches_reference(spark, data_dir, stored(data_dir, "documents"))


def test_handles_edge_case_rows(spark, tmp_path):
    languages = [None, "", "-", "é", "z", "￿", "😀"]
    docs = [
        {
            "doc_id": n,
            "lang": languages[n % 7 if n < 30 else 0],
            "text": "ü",
            "n_chars": n,
        }
        for n in range(-9, 40)
    ]
    docs += [
        {"doc_id": n, "lang": "z", "text": "", "source": "1:"} for n in range(50, 70)
    ]
    docs += [{"doc_id": n, "n_chars": 2**63 - 1} for n in range(70, 90)]
    docs += [
        {"doc_id": None},
        {"doc_id": 3, "lang": "é"},
        {"doc_id": 99, "lang": "alone", "text": prose(1, 300_000)},
    ]
    docs += docs[:3]
    make_df(spark, TABLE_SCHEMAS["documents"], docs).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_audit_matches_reference(spark, str(tmp_path), docs)


def test_new_version_copies_one_path_and_matches_rebuilt_root(spark):
    docs = with_conflicting_columns(
        documents(spark, [(n, prose(n, 3), "aa") for n in range(21)])
    )
    leaves = [
        compute_leaf_hash({"doc_id": n, "text": prose(n, 3), "lang": "aa"})
        for n in range(21)
    ]
    with configured(spark, {SMALL_INPUT_BYTES: 0}):
        manifest = build_manifest(docs, block_levels=2)
        changes = manifest.entries.selectExpr(*ADDRESS_COLUMNS).union(
            make_df(spark, "tree string, place long", [("2:aa", 21)])
        )
        versions = manifest.versions(
            changes.withColumn("leaf", F.lit(digest("new")))
        ).collect()
    assert (manifest.root, len(manifest.forest.tiers), len(versions)) == (
        build_merkle_tree(leaves)[0],
        3,
        21,
    )
    for version in versions:
        root, paths = build_merkle_tree(
            [
                digest("new") if n == version.place else leaf
                for n, leaf in enumerate(leaves)
            ]
        )
        assert (version.root, version.copied) == (
            root,
            [group[index] for group, index in paths[version.place]] + [root],
        )


@pytest.mark.parametrize("rows", [[], [(1, "only")]])
def test_root_is_none_for_empty_input_and_leaf_hash_for_single_row(spark, rows):
    manifest = build_manifest(documents(spark, rows))
    leaf = compute_leaf_hash({"doc_id": 1, "text": "only"}) if rows else None
    proofs = (
        manifest.proofs()
        .select("subroot", "proof", folded_root("leaf", "proof"))
        .collect()
    )
    assert (manifest.root, [tuple(row) for row in proofs]) == (
        leaf,
        [(leaf, [], leaf)] * len(rows),
    )
