"""Encode text as token ids using a `tokenizers` JSON file."""

import json
import os
from collections.abc import Callable
from functools import cache
from itertools import pairwise

import numpy as np
import tiktoken
import tokenizers

Encoder = Callable[[str], np.ndarray]

ID_TYPE = np.dtype("<u4")

# Pre-tokenization regex that a byte-level tokenizer uses to split text before applying BPE merges.
_BYTE_LEVEL_PATTERN = (
    r"""(?:'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
)


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level tokenizer (50,257 tokens) under `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder from the contents of a tokenizer file. The encoder does not add special tokens.

    Plain byte-level BPE uses `tiktoken`, which produces the same ids about five times faster.
    """
    get_hf_tokenizer = cache(lambda: tokenizers.Tokenizer.from_str(tokenizer_json))

    def encode_with_hf(text: str) -> np.ndarray:
        return np.array(
            get_hf_tokenizer().encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    config = json.loads(tokenizer_json)
    if not _is_plain_byte_level_bpe(config):
        return encode_with_hf
    tiktoken_encoding = _build_tiktoken_encoding(config)

    def encode_with_tiktoken(text: str) -> np.ndarray:
        try:
            return tiktoken_encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on about a million consecutive whitespace characters.
            return encode_with_hf(text)

    return encode_with_tiktoken


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check whether the tokenizer only applies byte-level pre-tokenization and BPE merges in ascending id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported_options = [
        pre_tokenizer["add_prefix_space"],
        *(config[name] for name in ("normalizer", "truncation", "padding")),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported_options):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return all(prev_id < next_id for prev_id, next_id in pairwise(merged_ids))


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding:
    # The tokenizer file maps non-printable bytes and the space to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    regular_tokens = (
        (token, rank)
        for token, rank in config["model"]["vocab"].items()
        if token not in special_tokens
    )
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in regular_tokens
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
