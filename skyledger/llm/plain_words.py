"""A fast path through the tokenizers library for plain words: letters with an optional trailing comma or period.

Much of the per-word cost comes from normalisation and regex pre-tokenization, both of which track
character offsets. With CLIP's configuration, these steps only lowercase a plain word and split off its
trailing comma or period, so such words are passed directly to the tokenizer's BPE model.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# Latin, Greek and Cyrillic letters unchanged by NFC. İ and Σ are excluded: they lowercase irregularly.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΤ-ώЀ-џ]+[,.]?$"
_END_OF_WORD_SUFFIX = "</w>"
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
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


class PlainWordTokenizer:
    """Encodes the words accepted by `takes` to the same token ids as the full `tokenizer`."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.applies = _is_clip_compatible(json.loads(tokenizer.to_str()))
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # Translation table from a plain word's code points to their byte-level form in the vocabulary.
        self.spellings = [
            char if char.isascii() else byte_level.pre_tokenize_str(char)[0][0]
            for char in map(chr, range(ord(max(_PLAIN_WORD_PATTERN)) + 1))
        ]
        self.bare = Tokenizer(tokenizer.model)
        self.bare.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocab = self.bare.get_vocab()
        self.ends_piece, self.is_stop = np.zeros(
            (2, max(vocab.values(), default=0) + 1), bool
        )
        self.ends_piece[
            [vocab[token] for token in vocab if token.endswith(_END_OF_WORD_SUFFIX)]
        ] = True
        self.is_stop[
            [
                vocab[token]
                for token in vocab.keys()
                & {f",{_END_OF_WORD_SUFFIX}", f".{_END_OF_WORD_SUFFIX}"}
            ]
        ] = True

    def takes(self, words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the plain words; all false if the tokenizer is not CLIP-compatible."""
        return (
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self.applies
        )

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words, returning the flattened token ids and the token count per word."""
        text = (
            " ".join(words)
            .lower()
            .replace(",", " ,")
            .replace(".", " .")
            .translate(self.spellings)
        )
        (encoding,) = self.bare.encode_batch_fast([text], add_special_tokens=False)
        ids = np.fromiter(encoding.ids, np.uint32)
        is_word_end = self.ends_piece.take(ids)
        is_word_end[:-1] &= ~self.is_stop.take(ids[1:])
        return ids, np.diff(np.flatnonzero(is_word_end), prepend=-1)


def _is_clip_compatible(config: dict) -> bool:
    """Check that a tokenizer preprocesses text like CLIP, marks word ends and has no plain-word added tokens."""
    model = config["model"]
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and (model.get("end_of_word_suffix"), model.get("ignore_merges"))
        == (_END_OF_WORD_SUFFIX, False)
        and not model.get("continuing_subword_prefix")
        and all(
            byte + _END_OF_WORD_SUFFIX in model["vocab"]
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
        and all("<" in token["content"] for token in config["added_tokens"])
    )
