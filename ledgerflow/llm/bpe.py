"""Byte-pair encoding as a streaming transducer, and the way back from ids to text.

The merge list decides which two tokens may stand side by side: those that encoding their joined text
gives back unchanged. Every prefix of a word then has exactly one last token, found among the tokens
that end there by asking which of them may follow the last token of what is before it. No token is
longer than the longest entry of the vocabulary, so that many symbols are the lookahead the merge list
needs: whatever all the tokenizations still open in that window have in common is final and is emitted
at once. Memory depends on the window, not on the length of the word.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Words and pairs of tokens whose result a task remembers; it starts anew when there are more.
CACHED = 500_000
# Characters by which the longest token at a place is looked up.
START = 4
# Stands for the vocabulary's word-end mark; byte-level vocabularies use no character from here on.
WORD_END = "\uE000"
LATIN = 0x250
# Control characters, and anything but Latin letters, general punctuation and currency signs.
OTHER = re.compile(r"[^\t-\r\x20-~\x80-\u024F\u2010-\u205E\u20A0-\u20B5]")


def latin_pattern(pattern: str) -> re.Pattern:
    """The same pattern for lower-case Latin text, with its letter and number classes written out."""
    of = lambda kind: "".join(re.escape(c) for c in map(chr, range(LATIN)) if unicodedata.category(c)[0] == kind)
    return re.compile(pattern.replace(r"\p{L}", of("L")).replace(r"\p{N}", of("N")))


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class MergeTransducer:
    """Encodes strings by a ranked merge list.

    A symbol is one character; the last of a word also carries ``WORD_END``. ``merges`` are pairs of
    tokens written that way, best rank first; ``symbols`` are all symbols that may occur.
    """

    def __init__(self, merges: Iterable[tuple[str, str]], symbols: Iterable[str]):
        self.rank = {tuple(pair): i for i, pair in enumerate(merges)}
        joined = {left + right for left, right in self.rank}
        # Only tokens that their own symbols encode to can ever be emitted.
        self.whole = {token for token in joined if self.merged(token) == [token]} | set(symbols)
        self.lookahead = max(map(len, self.whole), default=1)
        # Length of the longest token by its first characters; tokens too short for those have no entry.
        self.reach: dict[str, int] = {}
        for token in self.whole:
            if len(token) >= START:
                self.reach[token[:START]] = max(self.reach.get(token[:START], 0), len(token))
        self.next_to: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The definition of the encoding: join the pair ranked first, leftmost first, until none is left."""
        tokens = list(text)
        if text.endswith(WORD_END):
            tokens[-2:] = [text[-2:]]
        rank, none = self.rank, len(self.rank)
        while len(tokens) > 1:
            ranks = [rank.get(pair, none) for pair in zip(tokens, tokens[1:])]
            best = min(ranks)
            if best == none:
                break
            i = ranks.index(best)
            tokens[i:i + 2] = [tokens[i] + tokens[i + 1]]
        return tokens

    def may_follow(self, left: str, right: str) -> bool:
        pair = (left, right)
        known = self.next_to.get(pair)
        if known is None:
            if len(self.next_to) > CACHED:
                self.next_to.clear()
            known = self.next_to[pair] = not left or self.merged(left + right) == [left, right]
        return known

    def encode(self, text: str, context: str = "") -> list[str]:
        """Tokens of a text that fits the window and follows the token ``context``: longest first, stepping
        back where nothing may follow."""
        tokens: list[str] = []
        whole, reach, follows, n = self.whole, self.reach.get, self.next_to.get, len(text)
        # Places that no tokenization of the text so far can end at; a symbol is never cut.
        dead = {n - 1} if text.endswith(WORD_END) else set()
        start, end, before = 0, min(n, reach(text[:START], START - 1)), context
        while start < n:
            while end > start:
                token = text[start:end]
                if token in whole and end not in dead:
                    fits = follows((before, token))
                    if fits is None:
                        fits = self.may_follow(before, token)
                    if fits:
                        tokens.append(token)
                        before, start = token, end
                        end = min(n, start + reach(text[start:start + START], START - 1))
                        break
                end -= 1
            else:
                dead.add(start)
                end = start - 1
                start -= len(tokens.pop())
                before = tokens[-1] if tokens else context
        return tokens

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of a stream of symbols. When the window is full, all tokens are emitted that no further
        symbol can change; what is left at the end fits the window."""
        window, context, full = "", "", 4 * self.lookahead
        for symbol in symbols:
            if len(window) >= full:
                settled = self._settled(window, context)
                for token in settled:
                    yield token
                    window, context = window[len(token):], token
                full = 4 * self.lookahead if settled else 2 * full
            window += symbol
        yield from self.encode(window, context)

    def _settled(self, window: str, context: str) -> list[str]:
        """What the tokenizations that a later token can still build on all begin with."""
        # Per place the only token that can end there.
        last: dict[int, str] = {0: context}
        for end in range(1, len(window) + 1):
            for start in range(max(0, end - self.lookahead), end):
                token = window[start:end]
                if start in last and token in self.whole and self.may_follow(last[start], token):
                    last[end] = token
                    break

        def path(end: int) -> list[str]:
            tokens = []
            while end:
                tokens.append(last[end])
                end -= len(last[end])
            return tokens[::-1]

        open_ = [path(end) for end in range(len(window) - self.lookahead, len(window) + 1) if end in last]
        return [tokens[0] for tokens in takewhile(lambda tokens: len(set(tokens)) == 1, zip(*open_))]


class WordCodec:
    """Encoder and decoder for a byte-level vocabulary file with a word-end mark.

    Text is normalised as the file says (NFC, runs of white space to one space, lower case), cut into
    words by its split pattern, and each word goes through the transducer; its result is remembered.
    Special tokens standing in the text become their own id.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if kinds != ["NFC", "Replace", "Lowercase"] or spec["decoder"] is not None:
            raise ValueError(f"{path}: not a lower-case word vocabulary")
        mark = model["end_of_word_suffix"]
        inner = lambda token: token[:-len(mark)] + WORD_END if token.endswith(mark) else token
        self.mark = mark
        self.ids = {inner(token): i for token, i in model["vocab"].items()}
        symbols = byte_symbols()
        self.symbols = {b: c for b, c in symbols.items()}
        self.bytes = {c: b for b, c in symbols.items()}
        self.transducer = MergeTransducer(((inner(a), inner(b)) for a, b in model["merges"]),
                                          [c + end for c in symbols.values() for end in ("", WORD_END)])
        self.split = latin_pattern(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.tokens = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.numbers = {i: str(i) for i in self.tokens}
        self.known: dict[str, tuple[int, ...]] = {}
        self.reference = Tokenizer.from_file(path)

    def word(self, word: str) -> tuple[int, ...]:
        """Ids of one word, given in the characters that stand for its bytes."""
        ids = self.known.get(word)
        if ids is None:
            marked = word + WORD_END
            tokens = self.transducer.stream(chain(word[:-1], [marked[-2:]]))
            ids = tuple(map(self.ids.__getitem__, tokens))
            if len(self.known) >= CACHED:
                self.known.clear()
            self.known[word] = ids
        return ids

    def words(self, text: str) -> Iterable[str]:
        """The text's words in the characters that stand for their bytes."""
        if text.isascii() and not OTHER.search(text):
            return self.split.findall(text.lower())
        lower = unicodedata.normalize("NFC", text).lower()
        # Some capitals among the Latin letters have small forms outside them.
        if OTHER.search(text) or OTHER.search(lower):
            # Case and letter classes of later Unicode versions differ; the library's own tables decide.
            text = self.reference.normalizer.normalize_str(text)
            return [word for word, _ in self.reference.pre_tokenizer.pre_tokenize_str(text)]
        return [w if w.isascii() else w.encode("utf-8").decode("latin-1").translate(self.symbols) for w in self.split.findall(lower)]

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        known = self.known
        for i, part in enumerate(self.specials.split(text)):
            if i % 2:
                ids.append(self.special[part])
                continue
            for word in self.words(part):
                ids.extend(known.get(word) or self.word(word))
        return ids

    def decode_tokens(self, ids: Iterable[int]) -> str:
        """The tokens as they stand in the vocabulary, with a space between."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def decode_text(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text piece by piece: bytes of a character split over tokens wait for the rest."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            token = self.tokens[i]
            if token in self.special:
                yield state.decode(b"", True) + token
                state.reset()
                continue
            end = token.endswith(self.mark)
            data = bytes(self.bytes[c] for c in token.removesuffix(self.mark))
            yield state.decode(data) + (" " if end else "")
        yield state.decode(b"", True)


@functools.cache
def open_codec(path: str) -> WordCodec:
    """The codec of a vocabulary file, built once per Python process."""
    return WordCodec(path)


def _encode(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = open_codec(vocabulary)
        for batch in batches:
            counts, ids_hash, text_hash = [], [], []
            for text in batch.column(1).to_pylist():
                ids = codec.encode(text or "")
                counts.append(len(ids))
                ids_hash.append(hashlib.sha256(" ".join(map(codec.numbers.__getitem__, ids)).encode()).hexdigest())
                text_hash.append(hashlib.sha256(codec.decode_tokens(ids).encode("utf-8")).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(text_hash, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of tokens and the SHA-256 of its ids and of the text decoded from them.

    ``vocabulary`` is the path of the vocabulary file, readable on every executor. One row per input
    row; NULL counts as an empty text; other columns are ignored.
    """
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _encode(vocabulary), "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
