"""Byte-pair encoding by dynamic programming over prefixes.

Byte-pair merging is defined as a loop that merges the lowest-ranked pair
again and again. The same ids follow from a rule that looks at neighbours only:
a split of a word into tokens is its encoding exactly when every two adjacent
tokens would also come out if their joined text were encoded alone. Each prefix
of a word therefore has one possible last token. An automaton over the
vocabulary lists the tokens that end at each position, a pair test picks the one
that fits the last token of what stands before it, and following the choices
back from the end gives the ids in time linear in the word's length.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END = "\x00"  # stands for the vocabulary's end-of-word suffix; byte-level text never holds it
NEVER = 1 << 62


class PrefixEncoder:
    """Encodes words of a byte-pair vocabulary, given as the text of a ``tokenizers`` JSON file.

    ``memory_entries`` bounds each of the memories of words and of tested pairs;
    a full one takes no more, which costs time but changes no result.
    """

    def __init__(self, tokenizer_json: str, memory_entries: int = 400_000):
        parts = json.loads(tokenizer_json)
        model = parts["model"]
        suffix = model.get("end_of_word_suffix") or ""
        self.library = Tokenizer.from_str(tokenizer_json)
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.added_pattern = re.compile("|".join(f"({re.escape(t)})" for t in sorted(self.added, key=len, reverse=True)) or r"(?!)")
        self.end = END if suffix else ""
        self.names = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.added.items()}
        own = {t: (t[: -len(suffix)] + END if suffix and t.endswith(suffix) else t) for t in model["vocab"]}
        ids = {own[t]: i for t, i in model["vocab"].items()}
        self.ranks, halves = {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            left, right = own[left], own[right]
            self.ranks[ids[left], ids[right]] = rank
            halves.setdefault(ids[left + right], (ids[left], ids[right], rank))
        self.spines: dict[int, tuple[list, list]] = {}
        for token in ids.values():
            self._spines(token, halves)
        self.matches = ahocorasick.Automaton()
        for text, token in ids.items():
            if token not in halves or not self._meets_early(*halves[token][:2]):
                self.matches.add_word(text, (len(text), token))
        self.matches.make_automaton()
        self.plain_pattern = self._plain_pattern(parts)
        self.memory_entries = memory_entries
        self.fits: dict[int, bool] = {}
        self.words: dict[str, list[int]] = {}

    @staticmethod
    def _plain_pattern(parts: dict) -> regex.Pattern | None:
        """The word pattern, if printable ASCII needs no more than it and lower case: its byte-level letters are itself."""
        steps = parts["pre_tokenizer"].get("pretokenizers", [])
        lowers = any(n["type"] == "Lowercase" for n in parts["normalizer"].get("normalizers", []))
        if lowers and len(steps) == 2 and steps[0].get("behavior") == "Removed" and steps[0].get("invert"):
            return regex.compile(steps[0]["pattern"]["Regex"])
        return None

    def _spines(self, token: int, halves: dict) -> tuple[list, list]:
        """The parts of a token that touch its right and its left edge as it is built up, each with the rank of the merge that ends it."""
        if token not in self.spines:
            if token in halves:
                left, right, rank = halves[token]
                at_right, at_left = self._spines(right, halves)[0], self._spines(left, halves)[1]
                self.spines[token] = (
                    [*at_right[:-1], (right, rank), (token, NEVER)],
                    [*at_left[:-1], (left, rank), (token, NEVER)],
                )
            else:
                self.spines[token] = ([(token, NEVER)], [(token, NEVER)])
        return self.spines[token]

    def _meets_early(self, left: int, right: int) -> bool:
        """Whether parts of two neighbours merge across their border before both are complete."""
        at_border, after = self.spines[left][0], self.spines[right][1]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = at_border[i], after[j]
            if a_ends == b_ends == NEVER:
                return False
            across = self.ranks.get((a, b), NEVER)
            # Of equal pairs the leftmost merges first: one inside ``left`` precedes the border, one inside ``right`` follows it.
            if across < a_ends and across <= b_ends and across != NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _fit(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their joined text is encoded."""
        fits = (left, right) not in self.ranks and not self._meets_early(left, right)
        if len(self.fits) < self.memory_entries:
            self.fits[left << 32 | right] = fits
        return fits

    def encode_word(self, word: str) -> list[int]:
        """Ids of one pre-tokenised word, in the vocabulary's byte-level letters."""
        text = word + self.end
        last, begins = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        known = self.fits
        for at, (length, token) in self.matches.iter(text):
            end = at + 1
            if last[end] < 0:
                start = end - length
                if start:
                    before = last[start]
                    if before < 0:
                        continue
                    fits = known.get(before << 32 | token)
                    if not (self._fit(before, token) if fits is None else fits):
                        continue
                last[end], begins[end] = token, start
        ids, end = [], len(text)
        while end:
            ids.append(last[end])
            end = begins[end]
        return ids[::-1]

    def _words_of(self, text: str) -> list[str]:
        """The words of a text in byte-level letters, as the vocabulary's own rules cut them."""
        if self.plain_pattern and text.isascii() and text.isprintable():
            return self.plain_pattern.findall(text.lower())
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))]

    def _section(self, text: str) -> list[int]:
        out = []
        for word in self._words_of(text):
            ids = self.words.get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(word) <= 64 and len(self.words) < self.memory_entries:
                    self.words[word] = ids
            out += ids
        return out

    def encode(self, text: str) -> list[int]:
        """Ids of any text, added tokens recognised, as the ``tokenizers`` library gives without a template."""
        out = []
        at = 0
        for match in self.added_pattern.finditer(text):
            out += self._section(text[at : match.start()]) if match.start() > at else []
            out.append(self.added[match[0]])
            at = match.end()
        return out + (self._section(text[at:]) if at < len(text) else [])


class SpacedText:
    """Encodes and decodes whole texts through a bounded memory of what stands between spaces.

    For vocabularies that drop white space no word crosses a space, so a text's
    ids are its parts' ids in order. Long parts, such as lines of a script without
    spaces, seldom come twice and aren't remembered.
    """

    LONGEST_KNOWN = 64

    def __init__(self, encoder: PrefixEncoder, memory_entries: int = 400_000):
        self.encoder = encoder
        self.memory_entries = memory_entries
        self.parts: dict[str, tuple[bytes, str]] = {}

    def _part(self, part: str) -> tuple[bytes, str]:
        ids = self.encoder.encode(part)
        return np.array(ids, "<u4").tobytes(), "".join(f" {self.encoder.names[i]}" for i in ids)

    def encode_decode(self, text: str) -> tuple[bytes, str]:
        """The ids as little-endian 32-bit integers, and their tokens joined with spaces."""
        parts = text.split(" ")
        known = self.parts
        if fresh := {part: self._part(part) for part in set(parts).difference(known)}:
            if len(known) < self.memory_entries:
                known.update({part: own for part, own in fresh.items() if len(part) <= self.LONGEST_KNOWN})
            found = [known.get(part) or fresh[part] for part in parts]
        else:
            found = [known[part] for part in parts]
        return b"".join([f[0] for f in found]), "".join([f[1] for f in found])[1:]


_loaded: dict[str, SpacedText] = {}


def _texts_of(tokenizer_json: str) -> SpacedText:
    """One encoder per Python worker and vocabulary, kept between tasks."""
    name = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if name not in _loaded:
        _loaded[name] = SpacedText(PrefixEncoder(tokenizer_json))
    return _loaded[name]


def encode_and_decode(docs: DataFrame, tokenizer_json: str, *, key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Token counts and digests of every whole text's ids and of the text decoded from them.

    Returns ``key``, n_tokens, ids_sha256 (over little-endian unsigned 32-bit
    ids) and decoded_sha256, and with ``with_ids`` also the ids and the decoded
    text. A null text is empty: no ids, and the digests of nothing. Other columns
    of ``docs`` are ignored, and repeated rows each get their result.

    For vocabularies whose pre-tokeniser drops white space and that join decoded
    tokens with spaces. ``tokenizer_json`` is the vocabulary file's text, at most a few MB.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = _texts_of(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500)
                counts, ids_digests, text_digests, all_ids, decoded = [], [], [], [], []
                for text in rows.column("text"):
                    ids, back = texts.encode_decode(text.as_py())
                    counts.append(len(ids) // 4)
                    ids_digests.append(hashlib.sha256(ids).hexdigest())
                    text_digests.append(hashlib.sha256(back.encode()).hexdigest())
                    if with_ids:
                        all_ids.append(np.frombuffer(ids, "<u4").astype(np.int64))
                        decoded.append(back)
                columns = [rows.column("key"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]
                names = ["key", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns += [pa.array(all_ids, pa.list_(pa.int64())), pa.array(decoded, pa.string())]
                    names += ["ids", "decoded"]
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<long>, decoded string" * with_ids
    rows = docs.select(F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(encode, schema).withColumnRenamed("key", key)
