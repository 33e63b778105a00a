"""Chat template for encoding turns as tokens and decoding tokens back into turns.

A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``. The two markers are special tokens that input text cannot produce.
"""

import base64
import os
import re
from pathlib import Path
from urllib.parse import quote, unquote

import tiktoken

START, END = "<|im_start|>", "<|im_end|>"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MARKER_LOOKAHEAD = r"(?=\\*\|im_(?:start|end)\|>)"
_TO_ESCAPE = re.compile("<" + _MARKER_LOOKAHEAD)
_ESCAPED = re.compile(r"<\\" + _MARKER_LOOKAHEAD)
# Chunk long text, at word boundaries where possible, because the tokenizer cannot handle very long unbroken runs.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,8192}(?= \S|\Z)|.{8192}", re.DOTALL)

Vocabulary = dict[bytes, int]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a local byte-level BPE rank file, by default from the ``TOKENIZER_DIR`` directory."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def escape(text: str) -> str:
    """Escape each marker in ``text`` with a backslash. Markers that already look escaped get an extra one."""
    return _TO_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("<", text)


def parse(formatted: str) -> list[dict[str, str]]:
    """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""
    parts = (
        turn.removesuffix(f"{END}\n").partition("\n")
        for turn in formatted.split(START)[1:]
    )
    return [{"role": unquote(role), "text": unescape(text)} for role, _, text in parts]


class ChatTemplate:
    """Chat encoder and decoder for a vocabulary. The markers use the two ids after its highest token id."""

    def __init__(self, vocabulary: Vocabulary):
        self.start_id = max(vocabulary.values()) + 1
        self.end_id = self.start_id + 1
        markers = {START: self.start_id, END: self.end_id}
        self._bpe = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=vocabulary,
            special_tokens=markers,
        )

    def encode_turn(self, role: str, text: str) -> tuple[list[int], range]:
        """Return a turn's tokens and the index range of its text tokens. The role is percent-encoded."""
        header = [self.start_id, *self._encode(quote(role) + "\n")]
        body = self._encode(escape(text))
        footer = [self.end_id, self._bpe.encode_single_token("\n")]
        return header + body + footer, range(len(header), len(header) + len(body))

    def decode(self, tokens: list[int]) -> str:
        return self._bpe.decode(tokens, errors="strict")

    def _encode(self, text: str) -> list[int]:
        return [
            token
            for chunk in _TEXT_CHUNK_PATTERN.findall(text)
            for token in self._bpe.encode_ordinary(chunk)
        ]
