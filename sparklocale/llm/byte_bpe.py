"""Byte-level BPE vocabularies, read from a ``tokenizers`` file and applied by ``tiktoken``,
which finds the same ids several times faster."""

from __future__ import annotations

import json
from functools import cached_property

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBpe:
    """``encode`` gives a text's ids; the strings of added tokens count as plain text there.

    ``added`` are those strings, ``tokens`` the bytes of every other id, and ``loaded`` is
    the tokenizer of the file itself, which takes memory only while it is needed.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken

        self.file = tokenizer_file
        loaded = self.loaded
        # Byte-level vocabularies write printable bytes as themselves and the others as
        # the characters from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        self.added = {t.content for t in loaded.get_added_tokens_decoder().values()}
        vocabulary = {t: i for t, i in loaded.get_vocab().items() if t not in self.added}
        self._check(vocabulary, json.loads(loaded.to_str()))
        del self.loaded, loaded
        ranks = {bytes(byte_of[c] for c in t): i for t, i in vocabulary.items()}
        self.tokens = {i: t for t, i in ranks.items()}
        self.encode = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    @cached_property
    def loaded(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.file)

    @staticmethod
    def _check(vocabulary: dict[str, int], parts: dict) -> None:
        """``tiktoken`` takes ids as merge ranks and the split above as given."""
        first = parts["pre_tokenizer"] or {}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in parts["model"].get("merges", [])]
        ranks = [vocabulary.get(t, -1) for t in merged]
        plain = first.get("type") == "ByteLevel" and first.get("use_regex", True) and not first.get("add_prefix_space")
        if parts["normalizer"] or not plain or ranks != sorted(ranks) or -1 in ranks:
            raise ValueError("not a byte-level BPE vocabulary whose ids follow its merges")
