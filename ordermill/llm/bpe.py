"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Text is pre-tokenized into words. Within each word, the adjacent pair with the lowest merge rank is merged until
no merges remain. Symbols are stored in a doubly linked list and candidate pairs in a priority queue, with
stale entries skipped when popped. This takes O(n log n) time for a word of n bytes.

Letters and digits follow Unicode 16.0, matching the tokenizers library. The ``regex`` package also recognizes newer
characters, so text containing any of them is split with a slower pattern that excludes them from those classes.

Null or empty text produces no tokens, and long text is never truncated. Among pairs of equal rank, the leftmost
merges first. Duplicate rows and rows with a null ID are encoded normally. Extra columns are ignored. Empty input
produces no rows.
"""

import json
import os
from array import array
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, arrow_udf, col, sha2, size

from ordermill.llm.tasks import to_list_array, broadcast_model, map_texts

# The pre-tokenization pattern used by byte-level tokenizers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+"
# Letters and digits added to Unicode after version 16.0.
_RECENT_UNICODE_CHARS = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
_WORD_REGEX = regex.compile(_WORD_PATTERN.format(letter=r"\p{L}", digit=r"\p{N}"))
_WORD_REGEX_EXCLUDING_RECENT = regex.compile(
    _WORD_PATTERN.format(
        letter=rf"[\p{{L}}--{_RECENT_UNICODE_CHARS}]",
        digit=rf"[\p{{N}}--{_RECENT_UNICODE_CHARS}]",
    ),
    regex.VERSION1,
)
# Bytes that map to their own code point in a vocabulary file. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_TOMBSTONE = -1
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 64
_ROW_BATCH_SIZE = 256


class _WordCache(dict):
    """Cache of encoded words. It is cleared when full, which bounds memory and lets it adapt to the corpus."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


class BytePairCodec:
    """Byte-level BPE tokenizer built from the vocabulary, merges and special tokens in a ``tokenizer.json``."""

    def __init__(self, description: dict) -> None:
        _validate_tokenizer_config(description)
        vocabulary = description["model"]["vocab"]
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(non_printable)
        }
        self.byte_ids = [
            vocabulary[char] for char in sorted(char_to_byte, key=char_to_byte.get)
        ]

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in description["model"]["merges"]
        ]
        # Indexed by left ID, then right ID. Ranks are bit-shifted so a heap entry packs rank and position in one int.
        self.ranks = [{} for _ in range(max(vocabulary.values()) + 2)]
        for rank, (left, right) in enumerate(merges):
            self.ranks[vocabulary[left]][vocabulary[right]] = rank << _POSITION_BITS
        self.merged_ids = [vocabulary[left + right] for left, right in merges]

        self.special_ids = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        id_to_bytes = {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        for token, token_id in vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))
        self.strings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        )
        self.words = _WordCache(self._encode_word)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token IDs. Special token strings in the text map to their special token IDs."""
        has_recent_chars = pc.match_substring_regex(
            texts, _RECENT_UNICODE_CHARS
        ).to_pylist()
        encoded = [
            np.frombuffer(ids, np.int32)
            for ids in map(self._encode_text, texts.to_pylist(), has_recent_chars)
        ]
        return to_list_array(
            np.concatenate([np.empty(0, np.int32), *encoded]),
            np.array([len(ids) for ids in encoded]),
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = token_ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.strings))),
            ids,
            None,
        )
        token_bytes = to_list_array(
            self.strings.take(valid_ids).fill_null(b""),
            token_ids.value_lengths().fill_null(0).to_numpy(),
        )
        joined = pc.binary_join(token_bytes, pa.scalar(b"", pa.large_binary()))
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_text(self, text: str, has_recent_chars: bool) -> bytes:
        pattern = _WORD_REGEX_EXCLUDING_RECENT if has_recent_chars else _WORD_REGEX
        return b"".join(
            (
                array("i", [self.special_ids[part]]).tobytes()
                if index % 2
                else b"".join(
                    map(self.words.__getitem__, pattern.findall(part, concurrent=False))
                )
            )
            for index, part in enumerate(self.specials.split(text))
        )

    def _encode_word(self, word: str) -> bytes:
        # The last element is a sentinel for both ends of the linked list and never merges.
        symbols = [*map(self.byte_ids.__getitem__, word.encode()), _TOMBSTONE]
        prev_links = list(range(-1, len(symbols)))
        next_links = list(range(1, len(symbols) + 1))
        ranks = self.ranks
        heap = [
            ranks[a][b] + left
            for left, (a, b) in enumerate(pairwise(symbols))
            if b in ranks[a]
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            left = entry & _POSITION_MASK
            right = next_links[left]
            if ranks[symbols[left]].get(symbols[right]) != entry - left:
                continue
            merged_id = self.merged_ids[entry >> _POSITION_BITS]
            prev_pos = prev_links[left]
            next_pos = next_links[right]
            symbols[left], symbols[right] = merged_id, _TOMBSTONE
            next_links[left], prev_links[next_pos] = next_pos, left
            if (rank := ranks[symbols[prev_pos]].get(merged_id)) is not None:
                heappush(heap, rank + prev_pos)
            if (rank := ranks[merged_id].get(symbols[next_pos])) is not None:
                heappush(heap, rank + left)
        return array(
            "i", [symbol for symbol in symbols if symbol != _TOMBSTONE]
        ).tobytes()


def _validate_tokenizer_config(description: dict) -> None:
    """Reject configs with unsupported settings, since ignoring them would produce incorrect token IDs."""
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    unsupported_settings = (
        description["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in description["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_settings)
    ):
        raise ValueError(
            "only byte-level BPE without normaliser, affixes or dropout is supported"
        )


def load_codec(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> BytePairCodec:
    """Load a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return BytePairCodec(
        json.loads(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )
    )


def encode_documents(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return each document's ``doc_id`` and ``token_ids``. Null or empty text produces an empty array."""
    broadcast_codec = broadcast_model(documents.sparkSession, codec)
    token_ids = map_texts(
        lambda texts: broadcast_codec.value.encode(texts), "array<int>"
    )
    return documents.select("doc_id", token_ids.alias("token_ids"))


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return each row's ``doc_id`` and decoded ``text``. Null or empty ``token_ids`` produce an empty string."""
    broadcast_codec = broadcast_model(encoded_df.sparkSession, codec)

    @arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        batch_offsets = range(0, len(token_ids), _ROW_BATCH_SIZE)
        return pa.concat_arrays(
            [
                broadcast_codec.value.decode(token_ids.slice(offset, _ROW_BATCH_SIZE))
                for offset in batch_offsets
            ]
        )

    return encoded_df.select("doc_id", decode("token_ids").alias("text"))


def round_trip_documents(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``decoded`` text in a single pass, to verify that encoding is lossless."""
    broadcast_codec = broadcast_model(documents.sparkSession, codec)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = broadcast_codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, broadcast_codec.value.decode(token_ids)],
            ["token_ids", "decoded"],
        )

    round_trip = map_texts(
        encode_and_decode, "struct<token_ids:array<int>,decoded:string>"
    )
    return documents.select("doc_id", round_trip.alias("trip")).select(
        "doc_id", "trip.*"
    )


def token_summary_columns() -> list[Column]:
    """Return token count and SHA-256 digest columns for round-trip output, used to compare tokenized corpora."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
