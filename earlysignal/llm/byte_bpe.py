"""Byte-level byte-pair encoding and decoding of whole texts, merged by recursive DuckDB queries.

A text is split into words by the vocabulary's pattern. Each task sends the
words it has not met before to an in-process DuckDB: one row per token and
position. A recursive query joins neighbouring rows with the merge table and
contracts, word by word, the leftmost pair of the least rank together with its
equals further right, until no pair is left. Decoding joins the tokens with the
vocabulary and aggregates their bytes in order.

A step keeps one row per token, so a very long word is merged in rounds of
``STEPS`` steps, each of which starts from the last one's tokens alone.

Defined cases: a null text is an empty one and gives no tokens. Rows repeat as
they come; input columns other than the id and the text are ignored, so their
names cannot clash.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Words of a text; the vocabulary's merges never cross from one to the next.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words that one worker remembers before it starts afresh.
MEMORY_WORDS = 1_000_000
#: A worker merges once it holds so many new words, or so many words in all; a longer text is taken whole.
NEW_WORDS, HELD_WORDS = 40_000, 500_000
#: Contractions of a word within one recursive query.
STEPS = 32

#: Tokens of every word in ``letters`` after up to STEPS contractions. Positions are unique, with a gap between words.
MERGE_WORDS_SQL = f"""
WITH RECURSIVE parts AS (
  SELECT word, pos, till, token, 0 AS step FROM letters
  UNION ALL (
    WITH pairs AS (
      SELECT a.word, a.pos, b.pos AS gone, b.till, m.merged
      FROM parts a JOIN parts b ON b.pos = a.till JOIN merges m ON m.pair = a.token::BIGINT << 32 | b.token
      WHERE a.step < {STEPS}),
    least AS (SELECT word, min(merged) AS merged FROM pairs GROUP BY word),
    -- equal pairs that overlap, as in a row of equal letters, contract in turn: the first, the third and so on
    runs AS (
      SELECT *, sum(head) OVER (ORDER BY pos) AS run
      FROM (SELECT *, (lag(gone) OVER (ORDER BY pos) IS DISTINCT FROM pos)::INT AS head FROM pairs SEMI JOIN least USING (word, merged))),
    taken AS (SELECT pos, gone, till, merged FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY pos) % 2 = 1)
    SELECT p.word, p.pos, coalesce(t.till, p.till), coalesce(t.merged, p.token), p.step + 1
    FROM parts p SEMI JOIN least USING (word) LEFT JOIN taken t USING (pos)
    ANTI JOIN taken g ON g.gone = p.pos))
SELECT parts.* FROM parts JOIN (SELECT word, max(step) AS step FROM parts GROUP BY word) USING (word, step)"""

#: Token ids of each word and the bytes that they stand for.
DECODE_WORDS_SQL = """
SELECT word, string_agg(token::VARCHAR, ' ' ORDER BY pos) AS ids, string_agg(hex, '' ORDER BY pos) AS hex
FROM tokens JOIN vocabulary USING (token) GROUP BY word"""


class ByteCodec:
    """Encoder and decoder for a rank file: a line per token, its bytes in base 64 and its id."""

    def __init__(self, spec: str) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, spec.splitlines())}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(PATTERN).findall
        #: ids joined by one space, and bytes, of each word met
        self.known: dict[str, tuple[str, bytes]] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "1GB"})
        merges = [(self.ranks[t[:i]] << 32 | self.ranks[t[i:]], r) for t, r in self.ranks.items() for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        self._table("merges", pair=np.array([m[0] for m in merges], np.int64), merged=np.array([m[1] for m in merges], np.int32))
        self._table("vocabulary", token=np.array(list(self.ranks.values()), np.int32), hex=[t.hex() for t in self.ranks])
        self.db.execute("CREATE TABLE tokens (word INT, pos INT, till INT, token INT, step INT)")

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _letters(self, words: list[bytes]) -> pa.Table:
        """A row per byte of each word; a word that is a token itself is one row."""
        whole = np.array([self.ranks.get(w, -1) for w in words], np.int32)
        sizes = np.where(whole >= 0, 1, np.fromiter(map(len, words), np.int64, len(words)))
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        tokens = np.repeat(whole, sizes)
        tokens[tokens < 0] = self.single[np.frombuffer(b"".join([w for w, t in zip(words, whole) if t < 0]), np.uint8)]
        pos = np.arange(len(word), dtype=np.int32) + word
        return pa.table({"word": word, "pos": pos, "till": pos + np.int32(1), "token": tokens})

    def learn(self, words: list[str]) -> None:
        """Encode and decode new words."""
        open_ = self._letters([w.encode() for w in words])
        while len(open_):
            self.db.register("letters", open_)
            self.db.execute(f"INSERT INTO tokens {MERGE_WORDS_SQL}")
            open_ = self.db.sql(f"SELECT word, pos, till, token FROM tokens WHERE step = {STEPS}").to_arrow_table()
            self.db.execute(f"DELETE FROM tokens WHERE step = {STEPS}")
        for word, ids, text in self.db.execute(DECODE_WORDS_SQL).fetchall():
            self.known[words[word]] = ids, bytes.fromhex(text)
        self.db.execute("DELETE FROM tokens")

    def encode(self, texts: list[str]) -> Iterator[tuple[str, bytes]]:
        """(ids joined by one space, decoded bytes) of each text."""
        at = 0
        while at < len(texts):
            if len(self.known) > MEMORY_WORDS:
                self.known.clear()
            split, new, held = [], {}, 0
            while at < len(texts) and len(new) < NEW_WORDS and held < HELD_WORDS:
                split.append(self.split(texts[at]))
                held += len(split[-1])
                new.update(dict.fromkeys(w for w in split[-1] if w not in self.known))
                at += 1
            if new:
                self.learn(list(new))
            for words in split:
                found = [self.known[w] for w in words]
                yield " ".join([ids for ids, _ in found]), b"".join([text for _, text in found])


_codecs: dict[str, ByteCodec] = {}


def _codec(spec: str) -> ByteCodec:
    """One codec per vocabulary and worker process: its memory serves all tasks of the process."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = ByteCodec(spec)
    return _codecs[key]


def encode_bytes(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode each text with the rank file ``spec`` and decode it again.

    Returns the id column, ``n_tokens``, ``ids_sha256`` (digest of the decimal
    ids joined by one space) and ``decoded_sha256`` (digest of the decoded
    bytes); ``with_ids`` adds the ids themselves as ``token_ids``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)  # a vocabulary file of under a MB, whatever the corpus
    source = docs.select(docs[id_col].alias("key"), docs[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            counts, ids_digests, text_digests, all_ids = [], [], [], []
            for ids, decoded in codec.encode([t or "" for t in batch.column(1).to_pylist()]):
                counts.append(ids.count(" ") + 1 if ids else 0)
                ids_digests.append(hashlib.sha256(ids.encode()).hexdigest())
                text_digests.append(hashlib.sha256(decoded).hexdigest())
                if with_ids:
                    all_ids.append(np.array(ids.split(), np.int32))
            columns = {"key": batch.column(0), "n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(ids_digests, pa.string()), "decoded_sha256": pa.array(text_digests, pa.string())}
            if with_ids:
                columns["token_ids"] = pa.array(all_ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    kind = source.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids
    return source.mapInArrow(run, schema).withColumnRenamed("key", id_col)
