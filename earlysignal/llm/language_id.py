"""Language of each text by compression.

For every language a zstandard dictionary holds raw text of labelled documents.
A text compresses best with the dictionary of its own language, so the language
with the smallest output wins. The win is narrow when the runner-up is nearly
as small; such documents are marked as rejected.

Defined cases: a null text, or one without a letter, has the language ``und``,
score 0 and is rejected. A tie goes to the language with most labelled
documents. Without any labelled document all texts are ``und``. Rows repeat as
they come.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Raw text in a language's dictionary, at most, and labelled documents it is taken from.
DICTIONARY_BYTES, DICTIONARY_DOCS = 65_536, 60
#: Part by which the best output must be smaller than the second.
MIN_MARGIN = 0.005
#: Texts are compressed in blocks, so that the dictionary counts as much at the end as at the start.
BLOCK_BYTES = 4096
LEVEL = 6

_LETTER = regex.compile(r"\p{L}")
_TO_SPACE = bytes.maketrans(b"\n\t\r.,;:", b" " * 7)
_DROPPED = bytes(b for b in range(128) if not (97 <= b <= 122 or b in b" \n\t\r.,;:"))


def letters_of(text: str) -> bytes:
    """Lower-case text without digits and symbols."""
    return text.lower().encode("utf-8", "replace").translate(_TO_SPACE, _DROPPED)


@dataclass
class LanguageModel:
    """Raw dictionaries by language, the most frequent language first."""

    dictionaries: dict[str, bytes]

    def compressors(self, level: int = LEVEL) -> dict[str, zstandard.ZstdCompressor]:
        made = {}
        for lang, raw in self.dictionaries.items():
            shared = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=level)
            made[lang] = zstandard.ZstdCompressor(level=level, dict_data=shared, write_checksum=False, write_content_size=False, write_dict_id=False)
        return made


def classify(text: str | None, compressors: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    """(language, margin by which it wins, from 0 to 1)."""
    if not text or not compressors or not _LETTER.search(text):
        return UNDETERMINED, 0.0
    letters = letters_of(text)
    blocks = [letters[a : a + BLOCK_BYTES] for a in range(0, max(1, len(letters)), BLOCK_BYTES)]
    sizes = {lang: sum([len(c.compress(b)) for b in blocks]) for lang, c in compressors.items()}
    best = min(sizes, key=sizes.get)
    second = min((n for lang, n in sizes.items() if lang != best), default=2 * sizes[best])
    return best, 1 - sizes[best] / second


def joined_evenly(texts: list[bytes], size: int) -> bytes:
    """The texts in one dictionary of at most ``size`` bytes: equal shares, and what short texts leave over goes to longer ones."""
    left, share = size - len(texts) + 1, 0
    for done, n in enumerate(sorted(map(len, texts))):
        share = max(0, left) // (len(texts) - done)
        if n > share:
            break
        left, share = left - n, n
    return b" ".join([t[:share] for t in texts])[:size]


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", docs_per_language: int = DICTIONARY_DOCS, size: int = DICTIONARY_BYTES) -> LanguageModel:
    """Dictionaries from at most ``docs_per_language`` documents of each language, chosen by a hash of the id."""
    rows = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    frequent = {r.lang: r.n for r in rows.groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("n")).collect()}
    # the rank is cut off in every task before the shuffle, so a language with most rows moves no more than others
    place = F.row_number().over(Window.partitionBy("lang").orderBy("at", "text"))
    taken = (
        rows.select(F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("at"), F.left(text_col, F.lit(size)).alias("text"))
        .withColumn("place", place).filter(F.col("place") <= docs_per_language).collect()
    )
    texts: dict[str, list[str]] = {}
    for row in sorted(taken, key=lambda r: r.place):
        texts.setdefault(row.lang, []).append(row.text)
    order = sorted(texts, key=lambda lang: (-frequent[lang], lang))
    return LanguageModel({lang: joined_evenly(list(map(letters_of, texts[lang])), size).ljust(8) for lang in order})


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", min_margin: float = MIN_MARGIN) -> DataFrame:
    """The id of each document with ``lang_pred``, ``score`` (the margin) and ``rejected``."""
    source = docs.select(docs[id_col].alias("key"), docs[text_col].alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one dictionary of bounded size per language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = shared.value.compressors()
        for batch in batches:
            found = [classify(text.as_py(), compressors) for text in batch.column(1)]
            yield pa.RecordBatch.from_pydict({
                "key": batch.column(0), "lang_pred": pa.array([lang for lang, _ in found], pa.string()),
                "score": pa.array([s for _, s in found], pa.float64()), "rejected": pa.array([s < min_margin for _, s in found], pa.bool_()),
            })

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, lang_pred string, score double, rejected boolean").withColumnRenamed("key", id_col)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", min_margin: float = MIN_MARGIN) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose language is clear."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text_at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = shared.value.compressors()
        for batch in batches:
            yield batch.filter(pa.array([classify(t.as_py(), compressors)[1] >= min_margin for t in batch.column(text_at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
