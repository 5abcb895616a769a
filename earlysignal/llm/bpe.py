"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

Most words need no merging at all. A greedy longest match proposes the tokens
of a word; the proposal is the true encoding exactly when every two neighbours
stay apart if they are merged on their own. That test depends on the pair
alone, so it is answered once per pair and applied to all words of a batch as
array operations. Only words with a failing pair are merged step by step.

Texts are cut at white space first, and each distinct piece is encoded once
per worker process, so the cost follows the vocabulary more than the text.

Defined cases: a null text is an empty one and gives no tokens. Rows repeat as
they come; input columns other than the id and the text are ignored, so their
names cannot clash.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Distinct pieces of text that one worker remembers before it starts afresh.
MEMORY_PIECES = 1_000_000

_WORD_END = "</w>"
#: White space by the Unicode property; str.split() also cuts at the separators 0x1C to 0x1F.
_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def _byte_letters() -> dict[int, str]:
    """Printable stand-ins of the 256 bytes: Latin-1 letters keep their own, the others follow from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordPieceCodec:
    """Encoder and decoder for a tokenizer file whose words end in a marked token."""

    def __init__(self, spec: str) -> None:
        """``spec`` is the text of a tokenizers JSON file with a BPE model, lower-casing and an end-of-word suffix."""
        parsed = json.loads(spec)
        model = parsed["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != _WORD_END:
            raise ValueError("the file must hold a BPE model with the end-of-word suffix </w>")
        self.vocab: dict[str, int] = model["vocab"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: i for i, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.strings = {i: s for s, i in (self.vocab | self.special).items()}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = next(p for p in parsed["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split_words = regex.compile(split["pattern"]["Regex"])
        self.letters = _byte_letters()
        #: Tokens that merging can reach; a longest match may only propose these.
        self.reachable = {a + b for a, b in pairs if a + b in self.vocab}
        self.reachable |= {s + end for s in self.letters.values() for end in ("", _WORD_END)}
        self.longest = max(map(len, self.reachable))
        #: Memories hold only numbers and strings, which Python's garbage collector need not walk.
        self.memory_pieces = MEMORY_PIECES
        self.apart: dict[int, bool] = {}
        self.word_ids: dict[str, str] = {}
        self.piece_ids: dict[str, str] = {}
        self.piece_texts: dict[str, str] = {}

    # --- words -----------------------------------------------------------------

    def merge(self, parts: list[str]) -> list[str]:
        """Exact encoding: join the neighbours of the lowest rank until none can be joined."""
        parts, none = list(parts), len(self.ranks)
        ranks = [self.ranks.get(p, none) for p in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = self.ranks.get((parts[i], parts[i + 1]), none)
            if i:
                ranks[i - 1] = self.ranks.get((parts[i - 1], parts[i]), none)
        return parts

    @staticmethod
    def symbols(word: str) -> list[str]:
        """The start of merging: single letters, the last one with the end mark."""
        if word.endswith(_WORD_END):
            letters = list(word[: -len(_WORD_END)])
            return [*letters[:-1], letters[-1] + _WORD_END]
        return list(word)

    def propose(self, word: str) -> list[str]:
        """Greedy longest match over a word that ends in the end mark."""
        out, at, n = [], 0, len(word)
        letters = n - len(_WORD_END)
        while at < letters:
            if word[at:] in self.reachable:
                out.append(word[at:])
                break
            to = min(letters, at + self.longest)
            while word[at:to] not in self.reachable:
                to -= 1
            if to == letters:  # the last letter belongs to its end mark
                to -= 1
                while to > at and word[at:to] not in self.reachable:
                    to -= 1
            out.append(word[at:to])
            at = to
        return out

    def encode_words(self, words: list[str]) -> None:
        """Remember the tokens of new words (byte letters with the end mark)."""
        proposals = [self.propose(w) for w in words]
        sizes = np.fromiter(map(len, proposals), np.int64, len(proposals))
        flat = [t for p in proposals for t in p]
        ids = np.fromiter((self.vocab[t] for t in flat), np.int64, len(flat))
        word_of = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(word_of[1:] == word_of[:-1])  # each pair of neighbours within a word
        keys, where = np.unique((ids[inner] << 32) | ids[inner + 1], return_inverse=True)
        fits = np.empty(len(keys), np.bool_)
        for k, key in enumerate(keys.tolist()):
            known = self.apart.get(key)
            if known is None:
                left, right = self.strings[key >> 32], self.strings[key & 0xFFFFFFFF]
                known = self.apart[key] = self.merge(self.symbols(left) + self.symbols(right)) == [left, right]
            fits[k] = known
        failed = np.zeros(len(words), np.bool_)
        if len(keys):
            failed[word_of[inner[~fits[where]]]] = True
        for i, word in enumerate(words):
            tokens = self.merge(self.symbols(word)) if failed[i] else proposals[i]
            self.word_ids[word] = " ".join([str(self.vocab[t]) for t in tokens])

    # --- texts -----------------------------------------------------------------

    def _words_of(self, piece: str) -> Iterator[str]:
        """Byte-letter words of a piece without white space; special tokens come as they are."""
        for k, part in enumerate(self.cut_special.split(piece) if self.cut_special else [piece]):
            if k % 2:
                yield part
                continue
            text = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.split_words.findall(text):
                yield "".join([self.letters[b] for b in word.encode()]) + _WORD_END

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces of text not met before."""
        if len(self.piece_ids) > self.memory_pieces:
            for memory in (self.piece_ids, self.piece_texts, self.word_ids, self.apart):
                memory.clear()
        new = {p: list(self._words_of(p)) for p in set(pieces) if p not in self.piece_ids}
        if not new:
            return
        met = {w for words in new.values() for w in words if w not in self.word_ids and w not in self.special and w}
        self.encode_words(list(met))
        for piece, words in new.items():
            ids = " ".join([str(self.special[w]) if w in self.special else self.word_ids[w] for w in words if w])
            self.piece_ids[piece], self.piece_texts[piece] = ids, self.decode(map(int, ids.split()))

    def decode(self, ids: Iterable[int]) -> str:
        """Token strings joined by one space, as for a tokenizer file without a decoder."""
        return " ".join([self.strings[i] for i in ids])

    @staticmethod
    def cut(text: str) -> list[str]:
        return [p for p in _SPACE.split(text) if p] if _SEPARATORS.search(text) else text.split()

    def encode(self, text: str) -> tuple[str, str]:
        """(ids joined by one space, decoded text) of a whole text."""
        pieces = self.cut(text)
        self.learn(pieces)
        return " ".join(map(self.piece_ids.__getitem__, pieces)), " ".join(map(self.piece_texts.__getitem__, pieces))


_codecs: dict[str, WordPieceCodec] = {}


def _codec(spec: str) -> WordPieceCodec:
    """One codec per vocabulary and worker process: its memory serves all tasks of the process."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = WordPieceCodec(spec)
    return _codecs[key]


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False, memory_pieces: int = MEMORY_PIECES) -> DataFrame:
    """Encode each text and decode it again.

    Returns the id column, ``n_tokens``, ``ids_sha256`` (digest of the decimal
    ids joined by one space) and ``decoded_sha256`` (digest of the decoded
    text); ``with_ids`` adds the ids themselves as ``token_ids``. A worker that
    remembers fewer pieces of text needs less memory and more time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)  # a vocabulary file of a few MB, whatever the corpus
    source = docs.select(docs[id_col].alias("key"), docs[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        codec.memory_pieces = memory_pieces
        for batch in batches:
            counts, ids_digests, text_digests, all_ids = [], [], [], []
            for text in batch.column(1):
                ids, decoded = codec.encode(text.as_py() or "")
                counts.append(ids.count(" ") + 1 if ids else 0)
                ids_digests.append(hashlib.sha256(ids.encode()).hexdigest())
                text_digests.append(hashlib.sha256(decoded.encode()).hexdigest())
                if with_ids:
                    all_ids.append(np.array(ids.split(), np.int32))
            columns = {"key": batch.column(0), "n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(ids_digests, pa.string()), "decoded_sha256": pa.array(text_digests, pa.string())}
            if with_ids:
                columns["token_ids"] = pa.array(all_ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    kind = source.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids
    return source.mapInArrow(run, schema).withColumnRenamed("key", id_col)
