"""Encode text as token IDs using a trained tokenizer's vocabulary file."""

import base64
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa

from touchledger.llm.batches import lengths_to_offsets, concat_ranges

# Pre-tokenization pattern that GPT-2-style byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_OF_TEXT = "<|endoftext|>"

_MAX_VOCABULARY_BYTES = 256 << 20
# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# Word lookups need a hash table several times this size.
_MAX_CACHE_BYTES = 4 << 20
# The pre-tokenizer overflows its stack on unbroken runs of about a million characters.
_MAX_RUN_LENGTH = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, shipped to the executors with the tasks."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load BPE ranks (.tiktoken), a tokenizers file (.json) or SentencePiece (.model)."""
        path = Path(path)
        if path.suffix not in _ENCODERS:
            raise ValueError(f"{path.name} is none of {', '.join(_ENCODERS)}")
        if path.stat().st_size > _MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path.name} is too large to be a vocabulary")
        return cls(path.suffix, path.read_bytes())

    def encoder(self):
        """Build an encoder with ``size``, ``end_id`` and ``encode``, which returns IDs and offsets.

        Special token strings in the input are encoded as ordinary text.
        """
        return _ENCODERS[self.suffix](self.content)


class _TiktokenEncoder:
    """Byte-level BPE encoder that caches the token IDs of each distinct word.

    The pattern always splits before a space followed by a non-whitespace character, so a text's IDs
    are the concatenated IDs of the words between those split points.
    """

    def __init__(self, content: bytes):
        import tiktoken

        entries = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._merge = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self.end_id = max(ranks.values()) + 1
        self.size = self.end_id + 1
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[_MULTIBYTE_SPACE_LEAD_BYTES] = False
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = _to_utf8_buffers(texts.cast(pa.large_string()))
        is_boundary = self._word_starts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, _from_utf8_buffers(data, word_offsets)]
        ).dictionary_encode()
        # Arrow's allocator would otherwise retain the hash table's memory, which NumPy can't reuse.
        pa.default_memory_pool().release_unused()
        self._words = dict_encoded.dictionary
        self._learn(self._words[num_cached:])
        word_indices = dict_encoded.indices[num_cached:].to_numpy()
        lengths = np.diff(self._bounds)[word_indices]
        ids = self._ids.take(concat_ranges(self._bounds[word_indices], lengths))
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._bounds = _flatten_ids([])

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data) + 1, bool)
        is_start[:-2] = (data[:-1] == ord(" ")) & self._opens_word[data[1:]]
        return is_start

    def _learn(self, words: pa.Array) -> None:
        """Cache new words by encoding them as contiguous text and splitting IDs by byte offset."""
        data, offsets = _to_utf8_buffers(words)
        sizes = np.diff(offsets)
        is_long = sizes > _MAX_RUN_LENGTH
        continues_run = self._word_starts(data)[offsets[:-1]] & (sizes > 1) & ~is_long
        run_starts = np.flatnonzero(~continues_run | np.append(True, is_long)[:-1])
        chunks = []
        for run, needs_split in zip(
            _from_utf8_buffers(data, offsets[[*run_starts, -1]]).to_pylist(),
            is_long[run_starts],
        ):
            chunk_size = _MAX_RUN_LENGTH if needs_split else len(run)
            chunks += [
                run[start : start + chunk_size]
                for start in range(0, len(run), chunk_size)
            ]
        ids = np.fromiter(chain.from_iterable(map(self._merge, chunks)), np.uint32)
        ends = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets[1:])
        self._bounds = np.append(self._bounds, len(self._ids) + ends)
        self._ids = np.append(self._ids, ids)


class _HuggingFaceEncoder:
    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab_size = self._tokenizer.get_vocab_size()
        existing_end_id = self._tokenizer.token_to_id(END_OF_TEXT)
        self.end_id = vocab_size if existing_end_id is None else existing_end_id
        self.size = max(vocab_size, self.end_id + 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        return _flatten_ids(
            [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        )


class _SentencePieceEncoder:
    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self._processor = SentencePieceProcessor(model_proto=content)
        vocab_size = self._processor.vocab_size()
        self.end_id = (
            vocab_size if self._processor.eos_id() < 0 else self._processor.eos_id()
        )
        self.size = max(vocab_size, self.end_id + 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_ids(self._processor.encode(texts.to_pylist(), num_threads=1))


def _to_utf8_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets."""
    _, offsets_buffer, content = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )


def _flatten_ids(id_lists: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), np.uint32), lengths_to_offsets(
        [len(ids) for ids in id_lists]
    )


_ENCODERS = {
    ".tiktoken": _TiktokenEncoder,
    ".json": _HuggingFaceEncoder,
    ".model": _SentencePieceEncoder,
}
