"""Tokenize many texts at once, encoding each distinct word only once."""

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from gaugeline.llm.arrays import lengths_to_offsets

# Byte-level BPE pre-tokenization regex. The grouped alternatives are matched in one pass, without backtracking.
_PRE_TOKENIZER_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# Bytes that map to themselves in the vocabulary. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Matches the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTE_MASK = np.isin(range(256), [0x80, 0x81, 0x9A, 0xC2])

# Cannot occur inside a word, because the text would be split at its space.
_WORD_SEPARATOR = "! !"
# Rank-based merging is quadratic in word length, so longer words fall back to the original tokenizer.
_MAX_FAST_ENCODER_CHARS = 256


class FastEncoder(NamedTuple):
    """A tiktoken encoding and the byte length of each token, indexed by id (0 for the word separator)."""

    encoding: tiktoken.Encoding
    n_bytes: np.ndarray


def build_fast_encoder(tokenizer: Tokenizer) -> FastEncoder | None:
    """Convert a plain byte-level BPE to tiktoken, which is several times faster. Return None for other tokenizers."""
    spec = json.loads(tokenizer.to_str())
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or (pre_tokenizer["add_prefix_space"], pre_tokenizer["use_regex"])
        != (False, True)
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in added
        )
    ):
        return None
    merged_ids = [
        model["vocab"].get(left + right, -1) for left, right in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        return None
    remapped = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(b): b for b in _PRINTABLE_BYTES} | {
        chr(0x100 + i): b for i, b in enumerate(remapped)
    }
    special = {token["content"]: token["id"] for token in added} | {
        _WORD_SEPARATOR: tokenizer.get_vocab_size()
    }
    ranks = {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in model["vocab"].items()
        if token not in special
    }
    encoding = tiktoken.Encoding(
        "quick",
        pat_str=_PRE_TOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special,
    )
    token_to_id = ranks | {token["content"].encode(): token["id"] for token in added}
    n_bytes = np.zeros(encoding.n_vocab, np.int32)
    n_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
    return FastEncoder(encoding, n_bytes)


def encode(
    texts: Sequence[bytes], tokenizer: Tokenizer, fast_encoder: FastEncoder | None
) -> list[np.ndarray]:
    """Return the token ids that ``tokenizer`` produces for each text, without adding special tokens."""
    if fast_encoder is None:
        return [_encode_text(text.decode(), tokenizer) for text in texts]
    text_offsets = lengths_to_offsets(list(map(len, texts)))
    data = np.frombuffer(b"".join(texts), np.uint8)
    splits = _find_split_points(data, text_offsets)
    words = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    ).dictionary_encode()
    # Arrow's memory pool would otherwise retain the hash table's memory, which NumPy cannot reuse.
    pa.default_memory_pool().release_unused()
    encoded = _encode_words(words.dictionary, tokenizer, fast_encoder).take(
        words.indices
    )
    ids, id_offsets = _get_data_and_offsets(encoded)
    return np.split(
        ids.view(np.uint32), id_offsets[splits.searchsorted(text_offsets[1:-1])] // 4
    )


def _find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token spans: text boundaries and word starts (see :func:`_word_start_mask`)."""
    is_split = _word_start_mask(data)
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces that are not preceded by whitespace."""
    is_start = np.zeros(len(data) + 1, bool)
    np.logical_and(data[1:] == 0x20, data[:-1] > 0x20, out=is_start[1:-1])
    after_multibyte = np.flatnonzero(is_start[1:] & (data >= 0x80)) + 1
    is_start[after_multibyte] = ~_UNICODE_SPACE_BYTE_MASK[data[after_multibyte - 2]]
    return is_start


def _encode_words(
    words: pa.Array, tokenizer: Tokenizer, fast_encoder: FastEncoder
) -> pa.LargeBinaryArray:
    """Encode each word as a binary value of packed 32-bit token ids."""
    is_long = pc.utf8_length(words).to_numpy() > _MAX_FAST_ENCODER_CHARS
    short = _encode_concatenated(words.filter(~is_long), fast_encoder)
    if not is_long.any():
        return short
    indices = (
        np.where(is_long, len(short) + np.cumsum(is_long), np.cumsum(~is_long)) - 1
    )
    long = pa.array(
        [
            _encode_text(word, tokenizer).tobytes()
            for word in words.filter(is_long).to_pylist()
        ],
        short.type,
    )
    return pa.concat_arrays([short, long]).take(indices)


def _encode_concatenated(
    words: pa.Array, fast_encoder: FastEncoder
) -> pa.LargeBinaryArray:
    """Encode the words as a single string, then split the ids by word using token byte lengths.

    A separator costs as much to encode as a word, so it is inserted only where adjacent words would merge
    or could accidentally form a separator.
    """
    data, word_offsets = _get_data_and_offsets(words)
    boundaries = word_offsets[1:-1]
    separator = np.frombuffer(_WORD_SEPARATOR.encode(), np.uint8)
    insert_at = boundaries[
        ~_word_start_mask(data)[boundaries] | (data[boundaries - 1] == separator[0])
    ]
    text = (
        np.insert(
            data, insert_at.repeat(len(separator)), np.tile(separator, len(insert_at))
        )
        .tobytes()
        .decode()
    )
    ids = fast_encoder.encoding.encode_to_numpy(text, allowed_special="all")
    n_bytes = fast_encoder.n_bytes[ids]
    in_word = n_bytes > 0
    offsets = 4 * lengths_to_offsets(n_bytes[in_word]).searchsorted(word_offsets)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids[in_word])]
    return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)


def _get_data_and_offsets(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of an unsliced large string or large binary array."""
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def _encode_text(text: str, tokenizer: Tokenizer) -> np.ndarray:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
