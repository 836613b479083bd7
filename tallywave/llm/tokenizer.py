"""Byte-pair encoding (BPE) tokenizers loaded from tiktoken rank files."""

import base64
import hashlib
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import tiktoken

# GPT-2 style pre-tokenization pattern, used to split text before BPE merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Tokenizer:
    """A picklable tokenizer that holds its rank file's contents, so executors do not need access to the file."""

    name: str
    rank_file: bytes

    @classmethod
    def load(cls, name: str, tokenizer_dir: str | None = None) -> "Tokenizer":
        """Load ``<name>.tiktoken`` from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            name,
            Path(
                tokenizer_dir or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"
            ).read_bytes(),
        )

    @property
    def version(self) -> str:
        """The name plus a hash of the rank file, so counts from different vocabularies are never summed together."""
        return f"{self.name}@{hashlib.sha256(self.rank_file).hexdigest()[:12]}"

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.rank_file.splitlines())
        }
        return tiktoken.Encoding(
            self.name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def __reduce__(self) -> tuple:
        return Tokenizer, (self.name, self.rank_file)
