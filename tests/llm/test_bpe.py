"""Tests for byte-pair encoding: parity with the reference `tokenizers` library and lossless round trips."""

import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from farpoint.llm import bpe, queries
from farpoint.llm.bpe import BytePairCodec, unpack_token_ids
from farpoint.llm.vocabularies import vocabulary_path
from tests.comparison import assert_same_rows
from tests.llm.conftest import CONFLICTING_COLUMN_NAMES
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows, generate_prose

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
FRAGMENTS = [" ", "  ", "\n", "\xa0", "'s", "'LL", "the", "aaa", "7", "\u0301"]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|"]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's <|endoftext|>over<|ENDOFTEXT|>,   isn't  it?\n\n Yes </w>.",
    "".join(random.Random(0).choices("abcdeilnorst", k=3_000)),
    " ".join("ab" * n + "a" for n in (62, 63, 64, 65)),
    generate_prose(1, 2_000),
]


@pytest.fixture(scope="module", params=[WORD_LEVEL, BYTE_LEVEL])
def codecs(request) -> tuple[BytePairCodec, Tokenizer]:
    return BytePairCodec(vocabulary_path(request.param)), Tokenizer.from_file(
        vocabulary_path(request.param)
    )


def reference_round_trip(
    tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return token_ids, tokenizer.decode(token_ids, skip_special_tokens=False)


def random_text(rng: random.Random) -> str:
    """Generate text that mixes edge-case fragments with code points from all Unicode planes."""
    code_points = [
        rng.randrange(rng.choice([0x80, 0x250, 0x3100, 0x20000, 0x110000]))
        for _ in range(20)
    ]
    chars = [
        chr(code_point)
        for code_point in code_points
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    return "".join(rng.choices(FRAGMENTS + chars, k=rng.randrange(25)))


def test_random_text_round_trip_matches_reference(codecs):
    (codec, tokenizer), rng = codecs, random.Random(0)
    texts = [random_text(rng) for _ in range(3_000)]
    token_ids = unpack_token_ids(codec.encode_packed(pa.array(texts)))
    assert list(
        zip(token_ids.to_pylist(), codec.decode_lists(token_ids).to_pylist())
    ) == [reference_round_trip(tokenizer, t) for t in texts]


def test_edge_case_and_long_texts_match_reference_on_spark(codecs, documents):
    codec, tokenizer = codecs
    rows = [*enumerate(TEXTS), (3, "a"), (None, "a")]
    expected = [
        (*row, *CONFLICTING_COLUMN_NAMES, *reference_round_trip(tokenizer, row[1]))
        for row in rows
    ]
    assert_same_rows(codec.decode(codec.encode(documents(rows).coalesce(2))), expected)
    assert codec.decode(codec.encode(documents([]), packed=True)).collect() == []


def test_byte_level_round_trip_is_lossless_with_small_cache(monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 200)
    codec = BytePairCodec(vocabulary_path(BYTE_LEVEL))
    for text in TEXTS[1:]:
        assert codec.decode_lists(
            unpack_token_ids(codec.encode_packed(pa.array([text])))
        ).to_pylist() == [text]


def test_decoding_unknown_ids_and_invalid_utf8_matches_reference(codecs):
    codec, tokenizer = codecs
    decoded = codec.decode_lists(
        pa.array([[500, None, 999_999, -1, 160, 127], []], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [tokenizer.decode([500, 999_999, 160, 127]), ""]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(vocabulary_path(WORD_LEVEL)).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BytePairCodec(f"{tmp_path}/tokenizer.json")


def test_token_digests_query_matches_reference(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_LEVEL))
    expected = []
    for row in read_table_rows(corpus_dir, "documents"):
        token_ids, decoded = reference_round_trip(tokenizer, row["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (np.array(token_ids, "<u4").tobytes(), decoded.encode())
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert_same_rows(queries.token_digests(spark, corpus_dir), expected)
