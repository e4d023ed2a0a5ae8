"""Encode and decode text using a byte-level BPE file from the `tokenizers` library.

The library is used only for normalisation and pre-tokenisation, so the Unicode rules match those the vocabulary was
trained with. Merges are applied by `MergeTable`, and decoding is a table lookup.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer

from farpoint.functions.columns import column, with_struct_fields
from farpoint.llm.merges import MergeTable
from farpoint.llm.texts import (
    bounded_slices,
    to_flat_bytes,
    from_flat_bytes,
    map_slices,
    lengths_to_offsets,
    sanitise_text,
)

ID_BYTES = 4
_PACKED_ID = np.dtype("<u4")
_REMEMBERED_BYTES = 24 * 1024 * 1024
_BYTES_PER_MERGE = 128 * 1024

# Byte-level BPE maps printable Latin-1 bytes to themselves and all other bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_CHAR_TO_BYTE = {
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    ): byte
    for byte in range(256)
}
# True for bytes that cannot start a whitespace character in UTF-8.
_IS_WORD_START_BYTE = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        model.get("type") != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE that adds no space before a text"
        )
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError(
            f"a decoder of type {spec['decoder']['type']} is not supported"
        )
    for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        if model.get(option):
            raise ValueError(f"the BPE option {option} is not supported")
    for token in spec["added_tokens"]:
        if " " in token["content"] or any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(
                f"the added token {token['content']} must match as it stands and hold no space"
            )


def _split_at_word_starts(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space that starts a word, since no token spans that boundary.

    Return the dictionary-encoded segments and each text's offset into them.
    """
    data, offsets = to_flat_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[_IS_WORD_START_BYTE[data[spaces + 1]]]] = is_boundary[
        offsets
    ] = True
    bounds = np.flatnonzero(is_boundary)
    return from_flat_bytes(data, bounds).view(
        pa.large_string()
    ).dictionary_encode(), np.searchsorted(bounds, offsets)


class BytePairCodec:
    """The tokenizer in one `tokenizer.json` file, without its truncation, padding or added start and end tokens."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        vocab = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self._merges = MergeTable(
            {(vocab[a], vocab[b]): vocab[a + b] for a, b in pairs}
        )
        self._inner_ids, self._final_ids = np.zeros(
            (2, 256 + len(_NON_PRINTABLE_BYTES)), np.int32
        )
        for char in _CHAR_TO_BYTE:
            self._inner_ids[ord(char)], self._final_ids[ord(char)] = (
                vocab[char],
                vocab[char + suffix],
            )

        tokenizer = Tokenizer.from_file(str(path))
        self._normaliser = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # If the file defines no decoder, decoding joins the raw token strings with spaces.
        self._separator = b"" if spec["decoder"] else b" "
        id_to_bytes = {
            token_id: token.encode()
            for token, token_id in (vocab | self._added).items()
        }
        if spec["decoder"]:
            base_tokens = (token for token in vocab if token not in self._added)
            id_to_bytes |= {
                vocab[token]: bytes(map(_CHAR_TO_BYTE.get, token))
                for token in base_tokens
            }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )
        self._forget()

    def _forget(self) -> None:
        self._seen, self._seen_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )

    def _merge_stretches(self, segments: list[str]) -> pa.Array:
        """Tokenise each text segment and return its packed token ids."""
        words = []
        segment_offsets = [0]
        added_token_ids = {}
        for segment in segments:
            for i, piece in enumerate(self._around_added.split(segment)):
                if i % 2:
                    # Use a single-character placeholder for an added token; its real id is set below.
                    added_token_ids[len(words)] = self._added[piece]
                    words.append("!")
                else:
                    normalised = (
                        self._normaliser.normalize_str(piece)
                        if self._normaliser
                        else piece
                    )
                    words += [
                        word for word, _ in self._splitter.pre_tokenize_str(normalised)
                    ]
            segment_offsets.append(len(words))
        chars = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        ids = self._inner_ids[chars]
        ids[offsets[1:] - 1] = self._final_ids[chars[offsets[1:] - 1]]
        ids[offsets[list(added_token_ids)]] = list(added_token_ids.values())
        tokens, offsets = self._merges.apply(ids, offsets)
        return from_flat_bytes(
            tokens.astype(_PACKED_ID), offsets[segment_offsets] * ID_BYTES
        )

    def encode_packed(self, texts: pa.Array) -> pa.Array:
        """Encode each text as little-endian 32-bit token ids. Each task keeps a bounded cache of encoded segments."""
        if self._seen.nbytes + self._seen_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        segments, text_offsets = _split_at_word_starts(texts)
        cache_indices = (
            pc.index_in(segments.dictionary, self._seen).fill_null(-1).to_numpy().copy()
        )
        uncached = segments.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._seen) + np.arange(len(uncached))
        self._seen = pa.concat_arrays([self._seen, uncached])
        batches = bounded_slices(
            pc.binary_length(uncached).to_numpy(), _BYTES_PER_MERGE
        )
        merged = [
            self._merge_stretches(
                uncached[batch].to_numpy(zero_copy_only=False).tolist()
            )
            for batch in batches
        ]
        self._seen_ids = pa.concat_arrays([self._seen_ids, *merged])
        data, offsets = to_flat_bytes(
            self._seen_ids.take(cache_indices[segments.indices.to_numpy()])
        )
        return from_flat_bytes(data, offsets[text_offsets]).cast(pa.binary())

    def decode_lists(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, skipping null or unknown ids and replacing invalid UTF-8 with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            np.minimum(flat_ids.astype(np.uint32), len(self._spellings) - 1)
        )
        offsets = lengths_to_offsets(np.asarray(tokens.is_valid()))[
            lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        ]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def encode(
        self, documents: DataFrame, text: str = "text", packed: bool = False
    ) -> DataFrame:
        """Add a `token_ids` column: an int array or, if `packed`, a binary of little-endian 32-bit integers.

        Each text is encoded in full and independently, so duplicate rows get identical ids. Null or empty text
        produces no tokens.
        """
        if packed:
            return documents.withColumn(
                "token_ids",
                map_slices(sanitise_text(text), self.encode_packed, "binary"),
            )
        ids = map_slices(
            sanitise_text(text),
            lambda texts: unpack_token_ids(self.encode_packed(texts)),
            "array<int>",
        )
        return documents.withColumn("token_ids", ids)

    def decode(self, encoded_df: DataFrame, token_ids: str = "token_ids") -> DataFrame:
        """Add a `decoded` column from array or packed ids, keeping special tokens. Null decodes to an empty string."""
        if encoded_df.schema[token_ids].dataType == BinaryType():
            packed = F.coalesce(column(token_ids), F.lit(b""))
            decoded = map_slices(
                packed, lambda ids: self.decode_lists(unpack_token_ids(ids)), "string"
            )
        else:
            id_lists = F.coalesce(column(token_ids), F.array()).cast("array<int>")
            decoded = map_slices(id_lists, self.decode_lists, "string")
        return encoded_df.withColumn("decoded", decoded)

    def round_trip(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add packed `token_ids` and their `decoded` text, using one Python worker per task instead of two."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            packed = self.encode_packed(texts)
            return pa.StructArray.from_arrays(
                [packed, self.decode_lists(unpack_token_ids(packed))],
                ["token_ids", "decoded"],
            )

        results = map_slices(
            sanitise_text(text),
            encode_and_decode,
            "struct<token_ids: binary, decoded: string>",
        )
        return with_struct_fields(documents, results, ["token_ids", "decoded"])


def unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    """Unpack binary values of little-endian 32-bit token ids into lists of ints."""
    data, offsets = to_flat_bytes(packed)
    return pa.ListArray.from_arrays(
        offsets // ID_BYTES, data.view(_PACKED_ID).astype(np.int32)
    )
