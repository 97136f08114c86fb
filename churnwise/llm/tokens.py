"""Byte-pair token ids of texts, from a public vocabulary file of ranks and the added tokens beside it."""

from __future__ import annotations

import base64
import json
import os
from typing import NamedTuple

import numpy as np
import tiktoken

#: How this vocabulary family splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encoders: dict[int, tiktoken.Encoding] = {}


class Vocabulary(NamedTuple):
    """A rank file's content, and added tokens with their ids, such as the end of a text."""

    ranks: bytes
    added: tuple[tuple[str, int], ...]


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary, read where the job is started and sent along with its tasks.

    The added tokens stand in the JSON file of the same name, which must lie beside the rank file.
    """
    with open(path, "rb") as file:
        ranks = file.read()
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
        return Vocabulary(ranks, tuple((t["content"], t["id"]) for t in json.load(file)["added_tokens"]))


def encoder(vocabulary: Vocabulary) -> tiktoken.Encoding:
    """The encoder of a vocabulary, made once in each Python worker."""
    key = hash(vocabulary)
    if key not in _encoders:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
        _encoders[key] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens=dict(vocabulary.added))
    return _encoders[key]


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a text as 32-bit numbers; added tokens inside it get their own ids."""
    return encoding.encode_to_numpy(text, allowed_special="all")
