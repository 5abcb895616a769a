"""Reading-list checks over extracted paper text: excerpts, DOIs and title matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXCERPT_CHARS = 500
# A DOI: '10.', 4 to 9 digits, '/', then letters, digits and - . _ ; ( ) / :
DOI_PATTERN = r"10\.[0-9]{4,9}/[-._;()/:A-Za-z0-9]+"


def excerpt(text: F.Column, chars: int = EXCERPT_CHARS) -> F.Column:
    """Runs of Unicode white space collapsed to one space, trimmed, cut to ``chars`` characters."""
    collapsed = F.trim(F.regexp_replace(text, r"(?U)\s+", " "))
    return F.substring(collapsed, 1, chars)


def document_excerpt(paper_text: DataFrame, chars: int = EXCERPT_CHARS) -> DataFrame:
    """doc_id and the normalised first ``chars`` characters of its text."""
    return paper_text.select("doc_id", excerpt(F.col("text"), chars).alias("excerpt"))


def _doi_columns(paper_text: DataFrame) -> tuple[F.Column, F.Column]:
    meta = F.col("doi") if "doi" in paper_text.columns else F.lit(None).cast("string")
    has_meta = meta.isNotNull() & (meta != "")
    found = F.regexp_extract(F.col("text"), DOI_PATTERN, 0)
    doi = F.when(has_meta, meta).otherwise(F.coalesce(found, F.lit("")))
    source = F.when(has_meta, F.lit("metadata")).when(F.coalesce(found, F.lit("")) != "", F.lit("text")).otherwise(F.lit("none"))
    return doi, source


def extract_doi(paper_text: DataFrame) -> DataFrame:
    """doc_id, DOI (metadata first, else the first match in the full text, else '') and its source."""
    doi, source = _doi_columns(paper_text)
    return paper_text.select("doc_id", doi.alias("doi"), source.alias("source"))


def literature_matrix(paper_catalog: DataFrame, paper_text: DataFrame, chars: int = EXCERPT_CHARS) -> DataFrame:
    """Each reading-list entry with excerpt, DOI, metadata and whether its title occurs in the excerpt."""
    doi, _ = _doi_columns(paper_text)
    meta = {c: (F.col(c) if c in paper_text.columns else F.lit(None).cast("string")) for c in
            ("metadata_title", "metadata_author")}
    docs = paper_text.select(
        "doc_id", excerpt(F.col("text"), chars).alias("excerpt"), doi.alias("doi"),
        meta["metadata_title"].alias("metadata_title"), meta["metadata_author"].alias("metadata_author"),
        F.lit(True).alias("_has_doc"),
    )
    cat_cols = [c for c in ("doc_id", "title", "section", "year", "venue") if c in paper_catalog.columns]
    j = paper_catalog.select(*cat_cols).join(docs, "doc_id", "left")
    found = F.coalesce(F.col("_has_doc") & F.contains(F.lower("excerpt"), F.lower("title")), F.lit(False))
    status = F.when(F.col("_has_doc"), F.lit("ok")).otherwise(F.lit("missing_document"))
    return j.select(*cat_cols, "excerpt", "doi", "metadata_title", "metadata_author",
                    found.alias("title_found_in_excerpt"), status.alias("status"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). RE2's \s lacks some Unicode spaces, so the class is spelled out.
# ---------------------------------------------------------------------------

_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
_EXCERPT = f"substring(trim(regexp_replace(text, '{_WS}', ' ', 'g')), 1, {EXCERPT_CHARS})"
_FOUND = f"regexp_extract(text, '{DOI_PATTERN}', 0)"
_DOI = f"CASE WHEN doi IS NOT NULL AND doi <> '' THEN doi ELSE coalesce({_FOUND}, '') END"

DOCUMENT_EXCERPT_SQL = f"SELECT doc_id, {_EXCERPT} AS excerpt FROM paper_text"

EXTRACT_DOI_SQL = f"""SELECT doc_id, {_DOI} AS doi,
  CASE WHEN doi IS NOT NULL AND doi <> '' THEN 'metadata' WHEN coalesce({_FOUND}, '') <> '' THEN 'text' ELSE 'none' END
    AS source
FROM paper_text"""

LITERATURE_MATRIX_SQL = f"""WITH d AS (SELECT doc_id, {_EXCERPT} AS excerpt, {_DOI} AS doi, metadata_title, metadata_author
           FROM paper_text)
SELECT c.doc_id, c.title, c.section, c.year, c.venue, d.excerpt, d.doi, d.metadata_title, d.metadata_author,
  coalesce(d.doc_id IS NOT NULL AND contains(lower(d.excerpt), lower(c.title)), false) AS title_found_in_excerpt,
  CASE WHEN d.doc_id IS NOT NULL THEN 'ok' ELSE 'missing_document' END AS status
FROM paper_catalog c LEFT JOIN d ON c.doc_id = d.doc_id"""
