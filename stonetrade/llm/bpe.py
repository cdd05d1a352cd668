"""Byte-level BPE encoding and decoding using a compiled tokenization automaton."""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from stonetrade.llm.kernels.arrays import (
    Ragged,
    binary_array,
    binary_parts,
    list_array,
    prefix_sums,
    struct_array,
)
from stonetrade.llm.kernels.automaton import NO_TOKEN, MergeAutomaton
from stonetrade.llm.kernels.pretokens import WordSplitter
from stonetrade.llm.support.batches import apply_kernel
from stonetrade.llm.support.documents import text_or_empty, with_derived_columns
from stonetrade.storage.files import Location

_PACKED_ID = np.dtype("<i4")
# Each distinct word is encoded once per slice, so slices larger than the default are more efficient.
_SLICE_BYTES = 1 << 20
# Vocabulary files map these bytes to the same code points, and the remaining bytes, in order, to U+0100 and up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize the full `text` of each row in `docs`, adding `token_ids` and the token count `n_tokens`.

    `tokenizer_file` is a byte-level BPE tokenizer in the JSON format of the `tokenizers` library,
    on any file system Spark can access. No tokens are inserted, no truncation or padding is applied, and
    special token strings in the text are encoded as those tokens. The ids are an array or, if `packed`,
    little-endian 32-bit integers in one binary value. `with_decoded` adds the round-tripped text as `decoded`.

    Null or empty text yields no tokens, and invalid UTF-8 bytes are replaced with U+FFFD. Rows are
    processed independently, so no shuffle or id column is needed. Text length is limited only by
    Spark's 2 GB limit on the resulting ids value. The added columns overwrite input columns of the
    same name. Empty input produces an empty result.
    """
    tokenizer_bc = _broadcast_tokenizer(
        docs.sparkSession, Location(docs.sparkSession, tokenizer_file).read_text()
    )
    fields = {"token_ids": "binary" if packed else "array<int>", "n_tokens": "long"}
    fields |= {"decoded": "string"} if with_decoded else {}

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = tokenizer_bc.value.encode(texts)
        token_ids = binary_array(ids) if packed else list_array(ids.bounds, ids.values)
        decoded = (
            {"decoded": tokenizer_bc.value.decode(ids).cast(pa.string())}
            if with_decoded
            else {}
        )
        return struct_array(token_ids=token_ids, n_tokens=ids.sizes, **decoded)

    return_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in fields.items()
    )
    input_col = F.make_valid_utf8(text_or_empty()).cast("binary")
    encoded = apply_kernel(
        docs.sparkSession, encode_batch, input_col, return_schema, _SLICE_BYTES
    )
    return with_derived_columns(
        docs, encoded, lambda result: {name: result[name] for name in fields}
    )


def decode_tokens(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's `token_ids` into `text`. Accepts the array and packed formats of `encode_texts`.

    Special tokens are included in the output. Null, unknown and incomplete ids are skipped, null `token_ids`
    decode to an empty string, and a truncated UTF-8 sequence becomes U+FFFD.
    """
    tokenizer_bc = _broadcast_tokenizer(
        df.sparkSession, Location(df.sparkSession, tokenizer_file).read_text()
    )
    is_packed = df.select("token_ids").schema[0].dataType == BinaryType()

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        if is_packed:
            return tokenizer_bc.value.decode(_unpack_token_ids(binary_parts(id_lists)))
        lengths = pc.list_value_length(id_lists).to_numpy()
        return tokenizer_bc.value.decode(
            Ragged(
                id_lists.flatten().fill_null(NO_TOKEN).to_numpy(), prefix_sums(lengths)
            )
        )

    ids = F.col("token_ids")
    if is_packed:
        input_col = F.coalesce(
            ids.substr(F.lit(1), F.length(ids) - F.length(ids) % _PACKED_ID.itemsize),
            F.lit(b""),
        )
    else:
        input_col = F.coalesce(ids.try_cast("array<int>"), F.array())
    decoded = apply_kernel(df.sparkSession, decode_batch, input_col, "binary")
    return df.withColumn("text", F.make_valid_utf8(decoded.cast("string")))


class ByteTokenizer:
    """A byte-level BPE tokenizer compiled for use inside tasks. Its size depends only on the vocabulary."""

    def __init__(self, description: dict):
        _require_plain_byte_level(description)
        vocabulary = description["model"]["vocab"]
        added_tokens = {
            token["id"]: token["content"].encode()
            for token in description.get("added_tokens") or []
        }
        non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = {
            0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
        }
        bytes_by_id = {
            token_id: text.translate(byte_decoder).encode("latin-1", "replace")
            for text, token_id in vocabulary.items()
        }
        bytes_by_id |= added_tokens
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in description["model"]["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        _require_ordered_merges(token_bytes, merges)
        self.automaton = MergeAutomaton(token_bytes, merges)
        self._splitter = WordSplitter(list(added_tokens.values()))
        self._labels = pa.array(token_bytes, pa.binary())
        self._reserved = pa.array(added_tokens.values(), pa.binary())
        self._reserved_ids = np.array([*added_tokens, NO_TOKEN])

    def encode(self, texts: pa.Array) -> Ragged:
        text_bytes = binary_parts(texts)
        words = self._splitter.split(text_bytes)
        dict_encoded = binary_array(words).dictionary_encode()
        added_token_ids = self._reserved_ids[
            pc.index_in(dict_encoded.dictionary, self._reserved)
            .fill_null(-1)
            .to_numpy()
        ]
        word_token_ids = binary_array(
            self.automaton.encode(
                binary_parts(dict_encoded.dictionary), added_token_ids
            )
        )
        return _unpack_token_ids(
            _concat_pieces(
                word_token_ids,
                dict_encoded.indices,
                np.searchsorted(words.bounds, text_bytes.bounds),
            )
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Concatenate the token bytes of each id sequence, skipping unknown ids."""
        valid_ids = ids.where((ids.values >= 0) & (ids.values < len(self._labels)))
        return binary_array(
            _concat_pieces(self._labels, pa.array(valid_ids.values), valid_ids.bounds)
        )


@lru_cache(maxsize=2)
def _broadcast_tokenizer(spark: SparkSession, description: str) -> Broadcast:
    return spark.sparkContext.broadcast(ByteTokenizer(json.loads(description)))


def _concat_pieces(pieces: pa.Array, indices: pa.Array, bounds: np.ndarray) -> Ragged:
    """Concatenate the bytes of the selected pieces for each list of `indices` delimited by `bounds`."""
    selected = binary_parts(pieces.take(indices))
    return Ragged(selected.values, selected.bounds[bounds])


def _unpack_token_ids(packed_ids: Ragged) -> Ragged:
    return Ragged(
        packed_ids.values.view(_PACKED_ID), packed_ids.bounds // _PACKED_ID.itemsize
    )


def _require_plain_byte_level(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    unsupported_options = [
        description.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in description.get("added_tokens") or []:
        unsupported_options += map(token.get, ("single_word", "lstrip", "rstrip"))
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _require_ordered_merges(
    token_bytes: list[bytes], merges: list[tuple[int, int, int]]
) -> None:
    defined_ids = {
        token_id for token_id, token in enumerate(token_bytes) if len(token) == 1
    }
    if len(defined_ids) != 256:
        raise ValueError("the vocabulary must have one token for each byte")
    for left, right, merged in merges:
        if left not in defined_ids or right not in defined_ids or merged in defined_ids:
            raise ValueError(
                f"the merge into {token_bytes[merged]!r} must make a new token from earlier ones"
            )
        defined_ids.add(merged)
