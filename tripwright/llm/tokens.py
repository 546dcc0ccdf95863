"""The byte-level BPE vocabulary that texts are packed in."""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The same vocabulary for the slower library, which takes texts that the faster one refuses.
FULL_FILE = "byte_bpe_50k.json"
END_OF_TEXT = "<|endoftext|>"
#: How the vocabulary's own tokenizer splits text before merging bytes.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def load_encoding(folder: str) -> tiktoken.Encoding:
    """Read the vocabulary from ``folder``."""
    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


class Encoder:
    """Turns texts into token ids with the vocabulary in ``folder``."""

    def __init__(self, folder: str):
        self.folder, self.fast, self.full = folder, load_encoding(folder), None

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern gives up on white space of about a million characters
            self.full = self.full or Tokenizer.from_file(os.path.join(self.folder, FULL_FILE))
            return np.array(self.full.encode(text, add_special_tokens=False).ids, np.uint32)
