import hashlib
import random
import struct
import unicodedata

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from plantseries.llm import queries
from plantseries.llm.bpe import BytePairCodec, decode_documents, encode_documents
from plantseries.llm.corpus import get_tokenizer_path
from tests.builders import make_df
from tests.llm.builders import (
    collect_by_id,
    documents,
    prose,
    stored,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(queries.BPE_VOCABULARY))


def assert_same_encoding(codec, reference_tokenizer, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    for text, actual_ids in zip(texts, ids.to_pylist(), strict=True):
        assert (
            actual_ids == reference_tokenizer.encode(text, add_special_tokens=False).ids
        ), repr(text[:80])
    assert codec.decode(ids) == texts


def test_token_digests_match_reference_tokenizer(spark, data_dir, library):
    result = collect_by_id(queries.token_digests(spark, data_dir))
    for doc in stored(data_dir, "documents"):
        ids = library.encode(doc["text"] or "", add_special_tokens=False).ids
        packed, decoded = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        digests = [hashlib.sha256(data).hexdigest() for data in (packed, decoded)]
        assert result[doc["doc_id"]][1:] == (len(ids), *digests)


def test_mixed_text_encoding_matches_reference_tokenizer(codec, library):
    rng = random.Random(4)
    fragments = [
        "the",
        "'s",
        "'LL",
        " ",
        "  ",
        "\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "᠎",
        "é",
        "é",
    ]
    fragments += [
        "42",
        "½",
        "日本語",
        "😀",
        "!!",
        "a",
        "aa",
        "<|endoftext|>",
        "<|endoftext",
        "|>",
    ]
    assert_same_encoding(
        codec,
        library,
        ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(2000)],
    )


def test_unicode_character_classes_match_reference_tokenizer(codec, library):
    characters = [
        c for c in map(chr, range(0x110000)) if unicodedata.category(c) != "Cs"
    ]
    texts = [
        "".join(f"a{c}'s {c} " for c in characters[start : start + 64])
        for start in range(0, len(characters), 64)
    ]
    assert_same_encoding(codec, library, texts)


def test_encodes_long_words_and_tied_merge_ranks(codec, library):
    runs = [
        unit * count
        for unit in ("a", " ", "-", "ab", "é")
        for count in (2, 3, 7, 31, 32, 33, 64, 65, 1001)
    ]
    assert_same_encoding(codec, library, [*runs, prose(5, 8000).replace(" ", "")])
    for batch in ([], [""], ["<|endoftext|>"], ["x" * 70]):
        assert_same_encoding(codec, library, batch)


def test_edge_case_rows_round_trip(spark, codec):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, prose(6, 500_000)),
    ]
    decoded = decode_documents(
        encode_documents(with_conflicting_columns(documents(spark, rows)), codec), codec
    )
    assert [tuple(row) for row in decoded.drop("ids").collect()] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert (
        decode_documents(encode_documents(documents(spark, []), codec), codec).count()
        == 0
    )


def test_decode_handles_truncated_null_and_invalid_ids(spark, codec, library):
    truncated_ids = library.encode("😀", add_special_tokens=False).ids[:1]
    encoded = make_df(
        spark,
        "doc_id bigint, ids array<int>",
        [(1, truncated_ids), (2, None), (3, [None, -1, 10**6, 0])],
    )
    assert [row.text for row in decode_documents(encoded, codec).collect()] == [
        library.decode(truncated_ids),
        "",
        "!",
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.from_file(get_tokenizer_path("word_bpe_49k.json"))
