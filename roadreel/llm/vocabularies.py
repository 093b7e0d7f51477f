"""Vocabulary files of public tokenizers, shipped with the job so executors need no local copy."""

import hashlib
import os
from dataclasses import dataclass, field
from pathlib import Path

import tokenizers


@dataclass(frozen=True)
class Vocabulary:
    """The content of a vocabulary file. Workers cache objects built from it, keyed by its hash."""

    name: str
    sha256: str
    content: bytes = field(compare=False, repr=False)

    @classmethod
    def read(cls, path: str | os.PathLike) -> "Vocabulary":
        """Read a local file. Relative paths are resolved against ``TOKENIZER_DIR``, if set."""
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        content = file.read_bytes()
        return cls(file.name, hashlib.sha256(content).hexdigest(), content)

    def tokenizer(self) -> tokenizers.Tokenizer:
        """Build a tokenizer from a ``.json`` vocabulary, with truncation and padding disabled."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
