"""Byte-level BPE by distinct words: texts are split into the tokenizer's own
words with array operations, each distinct word is encoded once, and its ids
are put back at every position where the word stands."""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from offerflow.llm.arrays import gather, row_ends, span_hashes

LETTER, NUMBER, OTHER, SPACE, UNKNOWN = range(5)
#: Bytes in which a Python worker remembers words and their ids; beyond that it starts afresh.
REMEMBERED_BYTES = 32_000_000


class WordEncoder:
    """Encodes and decodes as the tokenizer in `path` does without adding
    special tokens, truncation or padding. Strings of special tokens inside a
    text become those tokens, as in the tokenizer."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        if self.tokenizer.normalizer or not isinstance(self.tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel) or self.tokenizer.pre_tokenizer.add_prefix_space:
            raise ValueError("only byte-level BPE without normalizer and prefix space can be split into words here")
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.merger = self._merger()
        self._forget()

    def _merger(self) -> tiktoken.Encoding | None:
        """The same merges in a form that is several times faster on single
        words. It merges by id, so it serves only if ids follow the merges."""
        model = json.loads(self.tokenizer.to_str())["model"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        in_order = [model["vocab"][a + b] for a, b in pairs]
        if in_order != list(range(256, 256 + len(pairs))) or model["ignore_merges"]:
            return None
        ranks = {piece: i for i, piece in enumerate(self.pieces()[: 256 + len(pairs)])}
        return tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        if not self.merger:
            return [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        special = {token: [self.tokenizer.token_to_id(token)] for token in self.special}
        return [special.get(word) or self.merger.encode_ordinary(word) for word in words]

    def _forget(self) -> None:
        #: Hashes of the words in ascending order, and where in `ids` each one's ids start and how many they are.
        self.keys = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _remember(self, keys: np.ndarray, words: list[str]) -> None:
        """Encode words that are not known yet; `keys` are their hashes, ascending."""
        encoded = self._encode_words(words)
        lengths = np.fromiter(map(len, encoded), np.int32, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32, lengths.sum())
        place = np.searchsorted(self.keys, keys)
        self.starts = np.insert(self.starts, place, len(self.ids) + np.cumsum(lengths, dtype=np.int64) - lengths)
        self.lengths = np.insert(self.lengths, place, lengths)
        self.keys = np.insert(self.keys, place, keys)
        self.ids = np.concatenate([self.ids, ids])

    def _kinds(self, characters: np.ndarray) -> np.ndarray:
        """Letter, number, white space or other, as the tokenizer itself splits."""
        kinds = self.kinds[characters]
        if (new := characters[kinds == UNKNOWN]).size:
            whole = lambda text: len(self.splitter.pre_tokenize_str(text)) == 1
            for code in np.unique(new).tolist():
                c = chr(code)
                self.kinds[code] = LETTER if whole(f"a{c}a") else NUMBER if whole(f"1{c}1") else OTHER if whole(f"!{c}!") else SPACE
            kinds = self.kinds[characters]
        return kinds

    def split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte position where each word starts (and the end of the data), and
        the first word of each text (and the number of words)."""
        if not len(data):
            return np.zeros(1, np.int64), np.zeros(len(offsets), np.int64)
        text = data.tobytes().decode()
        characters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        positions = np.flatnonzero((data & 0xC0) != 0x80)
        first = np.zeros(len(characters) + 1, bool)
        first[row_ends(positions, offsets)] = True
        inside = []
        for token in self.special:
            at = text.find(token)
            while at >= 0:
                first[[at, at + len(token)]] = True
                inside.append(np.arange(at + 1, at + len(token)))
                at = text.find(token, at + len(token))
        starts = word_starts(characters, self._kinds(characters), first[:-1])
        if inside:
            starts[np.concatenate(inside)] = False
        starts = np.append(positions[starts], len(data))
        return starts, row_ends(starts, offsets)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the offset of each text's first id."""
        starts, words = self.split(data, offsets)
        keys, first, inverse = np.unique(span_hashes(data, starts[:-1], starts[1:]), return_index=True, return_inverse=True)
        if sum(x.nbytes for x in (self.keys, self.starts, self.lengths, self.ids)) > REMEMBERED_BYTES:
            self._forget()
        if (new := np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))).size:
            raw = data.tobytes()
            self._remember(keys[new], [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), starts[first[new] + 1].tolist(), strict=True)])
        slots = np.searchsorted(self.keys, keys)[inverse]
        lengths = self.lengths[slots].astype(np.int64)
        return gather(self.ids, self.starts[slots], lengths), np.append(0, np.cumsum(lengths))[words]

    def pieces(self) -> list[bytes]:
        """The bytes that each id stands for."""
        # The byte-level alphabet: printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on, in order.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
        special = self.tokenizer.get_added_tokens_decoder()
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        return [special[i].content.encode() if i in special else bytes(byte_of[c] for c in self.tokenizer.id_to_token(i) or "") for i in range(size)]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, which keeps its words from task to task."""
    return WordEncoder(path)


def word_starts(characters: np.ndarray, kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Marks the characters at which a word of the byte-level split starts.

    A word is a run of letters, of numbers or of other signs, with one blank
    before it if there is one. A run of white space before a word leaves its
    last character to that word (a blank) or alone (any other); at the end of
    a text it is one word. 's 't 'm 'd 're 've 'll are words where no blank or
    sign precedes them."""
    space = kinds == SPACE
    starts = first.copy()
    starts[1:] |= kinds[1:] != kinds[:-1]
    before_word = ~space[1:] & ~first[1:]
    starts[:-1] |= space[:-1] & before_word
    starts[1:] &= ~((characters[:-1] == ord(" ")) & before_word)
    quotes = np.flatnonzero(starts & (characters == ord("'")))
    after = np.concatenate([characters, np.zeros(3, np.uint32)])
    ended = np.concatenate([first, np.ones(3, bool)])
    one, two = after[quotes + 1], after[quotes + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~ended[quotes + 1]
    long = np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]) & ~ended[quotes + 1] & ~ended[quotes + 2]
    starts = np.concatenate([starts, np.zeros(3, bool)])
    starts[quotes[short | long] + 1] = False
    starts[quotes[short] + 2] = True
    starts[quotes[long] + 3] = True
    return starts[: len(characters)]
