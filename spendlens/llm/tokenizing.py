"""Encode text as token ids using the ``tokenizers`` library."""

import json
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spendlens.llm.core.arrays import (
    to_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
)
from spendlens.llm.core.tasks import slice_batches

# Config of a tokenizer that lowercases, drops whitespace and passes each run of letters to its model separately.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Letters that normalisation only lowercases, and punctuation that ends a run of letters without combining with it.
_PLAIN_LETTERS = "".join(
    letter for letter in map(chr, range(0x100)) if letter.isalpha()
)
_PLAIN_PUNCTUATION = '.,;:!?)"*#$%&'
_TEXTS_PER_CALL = 1024


class Encoder:
    """Batch encoder equivalent to ``Tokenizer.encode`` with ``add_special_tokens=False``, no truncation or padding.

    If the tokenizer config guarantees that whitespace-separated words are encoded independently, each distinct word
    in a batch is encoded only once, which is several times faster.

    Attributes:
        size: Exclusive upper bound on token ids.
        id_type: Smallest dtype, uint16 or uint32, that fits every token id.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = max(self._tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.size <= 2**16 else "<u4")
        self._by_word = _encodes_words_independently(json.loads(definition))
        if self._by_word:
            normalise = self._tokenizer.normalizer.normalize_str
            pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
            self._spelling = {
                ord(letter): pre_tokenize(normalise(letter))[0][0]
                for letter in _PLAIN_LETTERS
            }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no tokens."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not self._by_word:
            encoded_batches = [
                self._encode_whole(batch["text"])
                for batch in slice_batches([pa.record_batch({"text": texts})])
            ]
            data, offsets = get_binary_buffers(pa.concat_arrays(encoded_batches))
            return data.view(self.id_type), offsets // self.id_type.itemsize
        words = pc.ascii_split_whitespace(texts)
        text_offsets = words.offsets.to_numpy()
        words = words.values.dictionary_encode()
        data, offsets = get_binary_buffers(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return data.view(self.id_type), offsets[text_offsets] // self.id_type.itemsize

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, with a fast path for the common case of plain letters and optional trailing punctuation."""
        stems = pc.ascii_rtrim(words, _PLAIN_PUNCTUATION)
        is_plain = pc.match_substring_regex(stems, f"^[{_PLAIN_LETTERS}]*$")
        stem_lengths = pc.binary_length(stems).to_numpy() * is_plain.to_numpy(
            zero_copy_only=False
        )
        data, offsets = get_binary_buffers(words)
        segments = to_binary_array(
            data,
            np.insert(offsets, np.arange(1, len(offsets)), offsets[:-1] + stem_lengths),
        )
        stems, suffixes = (
            segments.view(pa.large_string()).take(np.arange(start, len(segments), 2))
            for start in (0, 1)
        )
        stems = pc.ascii_lower(stems).dictionary_encode()
        suffixes = suffixes.dictionary_encode()
        return pc.binary_join_element_wise(
            self._encode_stems(stems.dictionary).take(stems.indices),
            self._encode_whole(suffixes.dictionary).take(suffixes.indices),
            pa.scalar(b"", pa.large_binary()),
        )

    def _encode_stems(self, stems: pa.Array) -> pa.Array:
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(stems)], stems), pa.scalar(" ", stems.type)
        )[0].as_py()
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for stem in joined.translate(self._spelling).split(" "):
            for token in tokenize(stem):
                ids.append(token.id)
            offsets.append(len(ids))
        return to_binary_array(np.array(ids, self.id_type), offsets)

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        decoded = (
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encoding.ids
            for batch in batched(decoded, _TEXTS_PER_CALL)
            for encoding in encode(batch, add_special_tokens=False)
        ]
        return to_binary_array(
            np.fromiter(chain.from_iterable(ids), self.id_type),
            lengths_to_offsets(list(map(len, ids))),
        )


def _encodes_words_independently(config: dict) -> bool:
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(
            content.startswith("<") and content.split() == [content]
            for content in added_tokens
        )
    )
