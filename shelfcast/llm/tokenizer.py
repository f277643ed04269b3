"""Fast, exact encoding with a byte-level BPE tokenizer file from the ``tokenizers`` library.

Byte-level BPE first splits text into pre-tokens (a word, number or run of punctuation, with its
leading space) and encodes each independently. Most pre-tokens repeat, so each batch is split with
NumPy and only those missing from the worker's cache are sent to the library. Text is split only
at guaranteed pre-token boundaries; ambiguous spans are left intact for the library to split.
"""

import json
import os
import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfcast.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Bytes of text per encoding batch; each batch requires one scan of the cache.
ENCODE_BATCH_BYTES = 2**22
CACHE_ENTRIES = 2**20
MAX_CACHED_LENGTH = 48
PRE_TOKENS_PER_CALL = 512

UNSURE, SPACE, LETTER, DIGIT, MARK, APOSTROPHE, VISIBLE = range(7)
# Maps each character class to the classes that start a new pre-token when they follow it.
SPLIT_BEFORE = {
    LETTER: (SPACE, DIGIT, MARK, APOSTROPHE),
    DIGIT: (SPACE, LETTER, MARK, APOSTROPHE),
    MARK: (SPACE, LETTER, DIGIT),
    APOSTROPHE: (SPACE,),
    VISIBLE: (SPACE,),
}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and the NumPy dtype used to store its token ids."""

    definition: str = field(repr=False)
    id_type: str

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a byte-level BPE file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        config = json.loads(definition := file.read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        ids = [
            *config["model"]["vocab"].values(),
            *(t["id"] for t in config["added_tokens"]),
        ]
        return cls(definition, "<u2" if max(ids) < 2**16 else "<u4")

    def on_workers(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Broadcast the definition and return a function that gets the worker-local encoder.

        Executors do not need the tokenizer file. Broadcast values persist across a worker's
        tasks, so the encoder and its cache are stored in the broadcast value for reuse.
        """
        broadcast_state = spark.sparkContext.broadcast({"definition": self.definition})
        id_type = self.id_type

        def get_encoder() -> Encoder:
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = Encoder(
                    broadcast_state.value["definition"], id_type
                )
            return broadcast_state.value["encoder"]

        return get_encoder


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens: ``codes`` index ``distinct``; ``bounds`` are text offsets."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


class Encoder:
    """A tokenizer with a bounded LRU cache of encoded pre-tokens."""

    def __init__(
        self, definition: str, id_type: str, cache_entries: int = CACHE_ENTRIES
    ):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._id_type = np.dtype(id_type)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._specials = [token.content.encode() for token in added_tokens.values()]
        vocab = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        self._token_bytes[list(added_tokens)] = list(map(len, self._specials))

        self._kinds = np.array(
            [_classify_character(chr(code_point)) for code_point in range(2**16)],
            np.uint8,
        )
        self._cuts = bytes(
            pair % 8 in SPLIT_BEFORE.get(pair // 8, ()) for pair in range(256)
        )

        self._cache_entries = cache_entries
        self._cached = pa.array([], pa.binary())
        self._cached_ids = self._encode_misses(self._cached)
        self._idle = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``eos_id`` after each text, and per-text offsets."""
        pre_tokens = self.split(texts)
        encoded = self.look_up(pre_tokens.distinct).take(pre_tokens.codes)
        data, offsets = get_bytes_and_offsets(encoded)
        offsets = offsets[pre_tokens.bounds] // self._id_type.itemsize
        ids = np.insert(data.view(self._id_type), offsets[1:], eos_id)
        return ids, offsets + np.arange(len(offsets))

    def split(self, texts: pa.Array) -> PreTokens:
        """Split texts into pre-tokens that can be encoded independently with identical results."""
        data, offsets = get_bytes_and_offsets(texts)
        raw = data.tobytes()
        char_classes = self._byte_kinds(raw)
        is_boundary = np.zeros(len(data) + 1, bool)
        class_pairs = char_classes[:-1] * 8 + char_classes[1:]
        is_boundary[1:-1] = np.frombuffer(
            class_pairs.tobytes().translate(self._cuts), bool
        )
        for special_token in self._specials:
            for match in re.finditer(re.escape(special_token), raw):
                is_boundary[match.start() + 1 : match.end()] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_array = to_binary_array(data, boundaries).dictionary_encode()
        return PreTokens(
            dict_array.dictionary,
            dict_array.indices.to_numpy(),
            boundaries.searchsorted(offsets),
        )

    def look_up(self, pre_tokens: pa.Array) -> pa.Array:
        """Return packed token ids for distinct ``pre_tokens``, encoding any cache misses."""
        input_indices = pc.index_in(self._cached, pre_tokens).fill_null(-1).to_numpy()
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(pre_tokens), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._cached) + np.arange(len(miss_indices))

        misses = pre_tokens.take(miss_indices)
        self._cached = pa.concat_arrays([self._cached, misses])
        self._cached_ids = pa.concat_arrays(
            [self._cached_ids, self._encode_misses(misses)]
        )
        self._idle = np.append(self._idle + 1, np.zeros(len(miss_indices), np.int32))
        self._idle[hit_indices] = 0
        packed_ids = self._cached_ids.take(cache_indices)
        self._evict()
        return packed_ids

    def lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token. ``pre_tokens`` must be distinct."""
        return (
            pc.binary_length(self.look_up(pre_tokens)).to_numpy()
            // self._id_type.itemsize
        )

    def _byte_kinds(self, raw: bytes) -> np.ndarray:
        """Return, for each UTF-8 byte, the class of the character it belongs to."""
        class_table = self._kinds[:128].tobytes() + bytes([VISIBLE] * 128)
        char_classes = np.frombuffer(bytearray(raw).translate(class_table), np.uint8)
        data = np.frombuffer(raw, np.uint8)
        lead_positions = np.flatnonzero(data >= 0xC0)
        for width, mask, prefix in ((2, 0x1F, 0xC0), (3, 0x0F, 0xE0)):
            starts = lead_positions[data[lead_positions] & (0xFF ^ mask) == prefix]
            code_points = (data[starts] & mask).astype(np.int64)
            for offset in range(1, width):
                code_points = code_points << 6 | data[starts + offset] & 0x3F
            char_classes[starts[:, None] + np.arange(width)] = self._kinds[
                code_points, None
            ]
        return char_classes

    def _encode_misses(self, misses: pa.Array) -> pa.Array:
        """Encode cache misses in batches, then map token ids to pre-tokens by byte offset."""
        words = misses.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(words), PRE_TOKENS_PER_CALL):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [words[start : start + PRE_TOKENS_PER_CALL]],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids += encoding.ids
        ids = np.array(ids, self._id_type)
        byte_offsets = sizes_to_offsets(self._token_bytes[ids])
        return to_binary_array(
            ids, byte_offsets.searchsorted(get_bytes_and_offsets(misses)[1])
        )

    def _evict(self) -> None:
        keep_indices = np.flatnonzero(
            pc.binary_length(self._cached).to_numpy() <= MAX_CACHED_LENGTH
        )
        if len(keep_indices) > self._cache_entries:
            keep_indices = keep_indices[
                np.argsort(self._idle[keep_indices], kind="stable")[
                    : self._cache_entries * 3 // 4
                ]
            ]
        if len(keep_indices) < len(self._cached):
            self._cached, self._cached_ids = self._cached.take(
                keep_indices
            ), self._cached_ids.take(keep_indices)
            self._idle = self._idle[keep_indices]


def unpack_ids(ids: Column | str, id_type: str) -> Column:
    """Unpack a binary column of token ids into an array of integers."""

    @F.arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        data, byte_offsets = get_bytes_and_offsets(packed)
        values = data.view(id_type)
        offsets = (byte_offsets // values.itemsize).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, values.astype(np.int32))

    return unpack(ids)


def _classify_character(character: str) -> int:
    """Classify a character, relying on its category only if stable across Unicode versions."""
    if character in " \t\n\v\f\r":
        return SPACE
    if character == "'":
        return APOSTROPHE
    major_category = unicodedata.category(character)[0]
    if (
        major_category in "CZ"
        or major_category != unicodedata.ucd_3_2_0.category(character)[0]
    ):
        return UNSURE
    return {"L": LETTER, "N": DIGIT}.get(major_category, MARK)


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            t[key]
            for t in config["added_tokens"]
            for key in ("lstrip", "rstrip", "single_word")
        ),
    )
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and not any(unsupported_options)
    )
