"""Byte-pair encoding and decoding with a deterministic token automaton.

The automaton has one state per token: the token read last. It starts with a
loop for every byte and grows by one gadget per merge, in merge order. The
gadget of ``u v -> w`` removes the arc ``v`` from state ``u``, gives ``w`` an arc
wherever ``u`` has one, and makes the state of ``w`` a copy of that of ``v``. What
remains accepts exactly the token sequences that byte-pair encoding produces,
so a word has one path, which is its encoding.

Written out, 50,000 merges would fill a table of 50,000 by 50,000 arcs. Each
gadget is therefore kept as its edit, and a row's arcs are worked out from the
edits when they are first needed and then stay in the table.
"""

from __future__ import annotations

import hashlib
import json
import struct
import unicodedata
from collections import defaultdict

import regex
from pyspark.sql import DataFrame

from supplyledger.llm.batches import with_text_results

# Contractions, letters, digits, other characters, white space before white space, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter_or_digit}]+|\s+(?!\S)|\s+"
# Entries that a task's word table may hold before its older half goes.
TABLE_ENTRIES = 400_000


class _NewerCharacter(Exception):
    """A word has a letter that the tokenizer's Unicode tables don't know."""


class _Table(dict):
    """Encodings by text, filled on demand; the older half is dropped when it is full."""

    def __init__(self, encode):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, key: str) -> bytes:
        ids = self.older.get(key)
        if ids is None:
            ids = self.encode(key)
        if len(self) >= TABLE_ENTRIES:
            self.older = dict(self)
            self.clear()
        self[key] = ids
        return ids


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def labels_of(tokenizer_json: str) -> dict[int, bytes]:
    """The bytes that each token id stands for, special tokens included."""
    spec, letters = json.loads(tokenizer_json), byte_letters()
    labels = {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    return labels | {t["id"]: t["content"].encode() for t in spec["added_tokens"]}


def newer_characters(tokenizer_json: str) -> frozenset[str]:
    """Letters and digits that ``regex`` knows and the tokenizer's own Unicode tables don't."""
    from tokenizers import Tokenizer

    split = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str
    known = regex.compile(r"\p{L}|\p{N}")
    unsure = (chr(c) for c in range(128, 0x110000) if unicodedata.category(chr(c)) == "Cn")
    return frozenset(c for c in unsure if known.match(c) and len(split(c + ".")) == 1)


class TokenAutomaton:
    """Encodes and decodes text as a byte-level BPE tokenizer file defines it.

    Every merge must create a token of its own. Special tokens in the text are
    taken as themselves, as the tokenizers library does.
    """

    def __init__(self, tokenizer_json: str, newer: frozenset[str] = frozenset()):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        vocabulary = spec["model"]["vocab"]
        self.labels = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        self.ids = {label: i for i, label in self.labels.items()}
        self.special = {t["content"]: struct.pack("<I", t["id"]) for t in spec["added_tokens"]}
        self.labels |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        # The longest label that begins with each two bytes (or one, at a word's end).
        self.longest: dict[bytes, int] = defaultdict(lambda: 1)
        for label in self.ids:
            self.longest[label[:2]] = max(self.longest[label[:2]], len(label))

        # The gadgets: when each token was made and of which two, and when an arc went.
        self.born = dict.fromkeys(self.labels, -1)
        self.halves: dict[int, tuple[int, int]] = {}
        self.removed: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            u, v = merge.split(" ") if isinstance(merge, str) else merge
            w = vocabulary[u + v]
            if w in self.halves:
                raise ValueError(f"two merges make the token {u + v!r}")
            self.born[w], self.halves[w] = rank, (vocabulary[u], vocabulary[v])
            self.removed[self.halves[w]] = rank
        self.arcs: dict[int, bool] = {}

        self.newer = newer
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.split = regex.compile(SPLIT.format(letter=r"\p{L}", digit=r"\p{N}", letter_or_digit=r"\p{L}\p{N}")).findall
        less = "--[" + "".join(map(regex.escape, sorted(newer))) + "]" if newer else ""
        self.exact_pattern = SPLIT.format(
            letter=rf"[\p{{L}}{less}]", digit=rf"[\p{{N}}{less}]", letter_or_digit=rf"[[\p{{L}}\p{{N}}]{less}]"
        )
        self.exact_split = None
        self.words = _Table(self._encode_word)

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state``: undo gadgets, newest first, looking for the arc's removal."""
        born, now = self.born, len(self.removed)
        while True:
            if self.removed.get((state, token), now) < now:
                return False
            if born[state] > born[token]:
                now, state = born[state], self.halves[state][1]
            elif born[token] >= 0:
                now, token = born[token] + 1, self.halves[token][0]
            else:
                return True

    def _encode_word(self, word: str) -> bytes:
        """Follow the longest label that has an arc; at a dead end take the last step back.

        Every part of the path is the only encoding of the bytes it covers, so
        no position is reached twice and the search is linear.
        """
        if not word.isascii() and not self.newer.isdisjoint(word):
            raise _NewerCharacter
        return self._walk(word)

    def _walk(self, word: str) -> bytes:
        data = word.encode("utf-8", "surrogatepass")
        ids, arcs, longest = self.ids, self.arcs, self.longest
        path: list[int] = []
        state, i, end = -1, 0, len(data)
        while i < end:
            j = min(end, i + longest[data[i : i + 2]])
            while True:
                token = ids.get(data[i:j])
                if token is not None:
                    if state < 0:
                        break
                    allowed = arcs.get(state << 32 | token)
                    if allowed is None:
                        if len(arcs) >= 4 * TABLE_ENTRIES:
                            arcs.clear()
                        allowed = arcs[state << 32 | token] = self.has_arc(state, token)
                    if allowed:
                        break
                j -= 1
                while j == i:
                    j = i - 1
                    i -= len(self.labels[path.pop()])
                    state = path[-1] if path else -1
            path.append(token)
            state, i = token, j
        return struct.pack(f"<{len(path)}I", *path)

    def _encode_plain(self, text: str) -> bytes:
        try:
            return b"".join(map(self.words.__getitem__, self.split(text)))
        except _NewerCharacter:
            self.exact_split = self.exact_split or regex.compile(self.exact_pattern, regex.V1).findall
            return b"".join(map(self._walk, self.exact_split(text)))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if self.special_split and any(s in text for s in self.special):
            parts = self.special_split.split(text)
            return b"".join(self.special.get(p) or self._encode_plain(p) for p in parts if p)
        return self._encode_plain(text)

    def decode(self, ids: bytes) -> str:
        """The text of the arc labels along ``ids``."""
        path = struct.unpack(f"<{len(ids) // 4}I", ids)
        return b"".join(map(self.labels.__getitem__, path)).decode("utf-8", "replace")


_COMPILED: dict[str, TokenAutomaton] = {}


def automaton_loader(docs: DataFrame, tokenizer_file: str):
    """A function for tasks that returns the automaton, compiled once per Python worker.

    The tokenizer file (a few MB whatever the data) is read here and broadcast.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        text = f.read()
    key = hashlib.sha256(text.encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast((text, newer_characters(text)))

    def load() -> TokenAutomaton:
        if key not in _COMPILED:
            _COMPILED[key] = TokenAutomaton(*shared.value)
        return _COMPILED[key]

    return load


def encode_decode(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Append ``ids`` (little-endian unsigned 32-bit), ``n_tokens`` and ``decoded`` to each row.

    A null text is encoded as an empty one: no ids. Repeated rows stay repeated;
    an empty table gives an empty table; columns of those names are replaced.
    """
    load = automaton_loader(docs, tokenizer_file)

    def make():
        automaton = load()

        def compute(texts):
            ids = [automaton.encode(t) for t in texts]
            return [ids, [len(i) // 4 for i in ids], [automaton.decode(i) for i in ids]]

        return compute

    return with_text_results(docs, text_col, "ids binary, n_tokens long, decoded string", make)
