"""Token ids from a file of the `tokenizers` library, with each distinct word of a slice encoded only once."""

import json
import os
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyworks.llm.arrays import sizes_to_offsets, from_binary, to_binary

CHUNKS_PER_CALL = 256
MAX_PLAIN_BYTES = 128

# How byte-level BPE splits a text before it merges bytes.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A blank, and then visible ASCII other than <, or letters that every version of Unicode knows as such.
_PLAIN_CHUNK = "^[ \n][!-;=-~À-ÖØ-öø-ſΑ-ΡΣ-ώЀ-џ]+$"
_WHITESPACE = " \n"
_PUNCTUATION = ".,;:!?"
# The last byte but one of every white-space character beyond ASCII, in UTF-8.
_UNICODE_WHITESPACE_BYTES = (0xC2, 0x80, 0x81, 0x9A, 0xA0)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in the given folder, or else in the one that `TOKENIZER_DIR` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer in a form that travels with tasks. `ranks` gives the ids by bytes if it is plain byte-level BPE."""

    content: str
    size: int
    ranks: dict[bytes, int] | None

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        content = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(content)
        ranks = _merge_ranks(tokenizer) if _splits_by_pattern(tokenizer) else None
        return cls(content, max(tokenizer.get_vocab().values()) + 1, ranks)

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if self.size <= 2**16 else "<u4")


class Encoder:
    """Gives the ids of `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    Byte-level BPE never merges across the end of a word, so texts are cut there and equal chunks are encoded once.
    Plain chunks take the same merges through the quicker `tiktoken`. Any other kind of tokenizer gets whole texts.
    """

    def __init__(self, file: TokenizerFile) -> None:
        self._file = file
        self._tokenizer = Tokenizer.from_str(file.content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if file.ranks:
            self._quick = tiktoken.Encoding(
                "",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=file.ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(file.size, np.int64)
            self._token_bytes[list(file.ranks.values())] = list(map(len, file.ranks))
            for number, token in self._tokenizer.get_added_tokens_decoder().items():
                self._token_bytes[number] = len(token.content)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds of each text's ids."""
        dtype = self._file.dtype
        if not self._file.ranks:
            parts = [self._encode_apart([text]) for text in texts.to_pylist()]
            return np.concatenate(parts), sizes_to_offsets(
                np.array([len(part) for part in parts])
            )
        data, text_bounds = from_binary(texts)
        chunk_bounds = _chunk_bounds(data, text_bounds)
        chunks = (
            to_binary(data, chunk_bounds).view(pa.large_string()).dictionary_encode()
        )
        id_bytes, id_bounds = from_binary(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return (
            id_bytes.view(dtype),
            id_bounds[np.searchsorted(chunk_bounds, text_bounds)] // dtype.itemsize,
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Each chunk's ids as bytes. Chunks are encoded in a row, and the lengths of the tokens tell them apart."""
        is_plain = np.asarray(pc.match_substring_regex(chunks, _PLAIN_CHUNK))
        is_plain = is_plain & (pc.binary_length(chunks).to_numpy() <= MAX_PLAIN_BYTES)
        order = np.argsort(~is_plain, kind="stable")
        plain = np.count_nonzero(is_plain)
        chunks = chunks.take(order)
        data, bounds = from_binary(chunks)
        parts = [
            self._quick.encode_to_numpy(
                data[: bounds[plain]].tobytes().decode(), disallowed_special=()
            )
        ]
        parts += map(
            self._encode_apart, batched(chunks[plain:].to_pylist(), CHUNKS_PER_CALL)
        )
        ids = np.concatenate(parts).astype(self._file.dtype)
        return to_binary(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), bounds)
        ).take(np.argsort(order))

    def _encode_apart(self, strings: list[str] | tuple[str, ...]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [list(strings)], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, self._file.dtype)


def _splits_by_pattern(tokenizer: Tokenizer) -> bool:
    """Whether nothing but `_SPLIT_PATTERN` acts on a text before BPE, apart from added tokens such as <end>."""
    splitter = tokenizer.pre_tokenizer
    return (
        isinstance(tokenizer.model, models.BPE)
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.content.isascii()
            and token.content.startswith("<")
            and set(token.content).isdisjoint(_WHITESPACE + _PUNCTUATION)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _merge_ranks(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """The ids by bytes, if always merging into the lowest id is the same as following the list of merges.

    That is so when the ids rise along the list, and every token's own spelling merges into just that token.
    """
    # A visible byte is written as its own character, and the others take the characters from 256 on.
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    byte_of = dict(
        zip(alphabet, sorted(range(256), key=lambda byte: chr(byte) not in alphabet))
    )
    merged = [
        "".join(pair) for pair in json.loads(tokenizer.to_str())["model"]["merges"]
    ]
    model = tokenizer.model
    ids = tokenizer.get_vocab()
    if any(
        [token.value for token in model.tokenize(spelling)] != [spelling]
        for spelling in alphabet + merged
    ):
        return None
    if merged != sorted(set(merged), key=ids.get):
        return None
    return {
        bytes(map(byte_of.get, spelling)): ids[spelling]
        for spelling in alphabet + merged
    }


def _chunk_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Cut between texts, before a blank that follows a visible character, and before a stop that follows a letter."""
    marked = data.tobytes().translate(
        bytes(chr(byte) in _WHITESPACE + _PUNCTUATION for byte in range(256))
    )
    places = np.flatnonzero(np.frombuffer(marked, bool)[2:]) + 2
    before = data[places - 1]
    after_visible = (before > 32) & (
        (before < 128) | ~np.isin(data[places - 2], _UNICODE_WHITESPACE_BYTES)
    )
    after_letter = (before | 32 >= ord("a")) & (before | 32 <= ord("z"))
    cuts = np.zeros(len(data) + 1, bool)
    cuts[places] = np.where(data[places] <= 32, after_visible, after_letter)
    cuts[text_bounds] = True
    return np.flatnonzero(cuts)
