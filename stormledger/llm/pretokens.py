"""Normalize and pre-tokenize texts according to a byte-level tokenizer file."""

import json
import re
import unicodedata
from collections.abc import Callable
from functools import partial

import regex
from tokenizers import Tokenizer

# Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(code_point): byte for code_point, byte in enumerate(_UNPRINTABLE_BYTES, 256)
}

# The built-in regex of the ``tokenizers`` ByteLevel pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class PreTokenizer:
    """A pre-tokenizer that runs several times faster than ``tokenizers`` by skipping offset tracking.

    Unicode tables differ between versions, so texts containing recently added or special-cased characters fall
    back to the library implementation.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        if any(
            token[option]
            for token in config["added_tokens"]
            for option in _ADDED_TOKEN_OPTIONS
        ):
            raise ValueError("added tokens must match exactly as they are spelled")
        self._steps = _build_normalization_steps(config["normalizer"])
        self._pattern = regex.compile(_get_split_pattern(config["pre_tokenizer"]))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = map(
            regex.escape, sorted(self._special_ids, key=len, reverse=True)
        )
        self._special = regex.compile(f"({'|'.join(special_patterns) or '(?!)'})")

    def split(self, texts: list[str]) -> tuple[list[bytes], list[int], dict[int, int]]:
        """Return a flat list of pre-tokens, each text's offset into it, and special token ids keyed by position."""
        fallback_chars = {
            char for char in set("".join(texts)) if not _is_unicode_stable(char)
        }
        fallback_chars |= {token[0] for token in self._special_ids}
        pretokens = []
        offsets = [0]
        special_ids_by_index = {}
        for text in texts:
            if fallback_chars.isdisjoint(text):
                for step in self._steps:
                    text = step(text)
                pretokens += map(
                    str.encode, self._pattern.findall(text, concurrent=False)
                )
            else:
                for part in self._special.split(text):
                    if part in self._special_ids:
                        special_ids_by_index[len(pretokens)] = self._special_ids[part]
                        pretokens.append(b"\0")
                    else:
                        pretokens += self._by_library(part)
            offsets.append(len(pretokens))
        return pretokens, offsets, special_ids_by_index

    def _by_library(self, text: str) -> list[bytes]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [
            bytes(map(CHAR_TO_BYTE.get, pretoken))
            for pretoken, _ in self._splitter.pre_tokenize_str(normalized)
        ]


def _is_unicode_stable(char: str) -> bool:
    """Return whether ``char`` is basic whitespace or a visible character with the same category as in Unicode 3.2.

    Capital sigma is excluded because Python applies the final-sigma lowercasing rule and ``tokenizers`` does not.
    """
    category = unicodedata.category(char)
    has_stable_category = category[
        0
    ] in "LMNPS" and category == unicodedata.ucd_3_2_0.category(char)
    return char in " \t\n\r" or (has_stable_category and char != "Σ")


def _build_normalization_steps(normalizer: dict | None) -> list[Callable[[str], str]]:
    match normalizer:
        case None:
            return []
        case {"type": "Sequence", "normalizers": children}:
            return [
                step for child in children for step in _build_normalization_steps(child)
            ]
        case {"type": "NFC"}:
            return [partial(unicodedata.normalize, "NFC")]
        case {"type": "Lowercase"}:
            return [str.lower]
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return [partial(re.compile(r"\s+").sub, " ")]
    raise ValueError(f"unsupported normalizer: {normalizer}")


def _get_split_pattern(pre_tokenizer: dict | None) -> str:
    match pre_tokenizer:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return _BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {pre_tokenizer}")
