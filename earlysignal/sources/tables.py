"""Loading the six course tables (plus score logs and papers) by column name.

Columns are selected by name, so extra columns are ignored and a missing
required column fails at load time rather than deep inside a plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Columns each input must carry; anything else in the files is left out.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "student_info": (
        "code_module", "code_presentation", "id_student", "gender", "region", "highest_education", "imd_band",
        "age_band", "num_of_prev_attempts", "studied_credits", "disability", "final_result",
    ),
    "student_registration": ("code_module", "code_presentation", "id_student", "date_registration"),
    "vle": ("id_site", "code_module", "code_presentation", "activity_type"),
    "student_vle": ("code_module", "code_presentation", "id_student", "id_site", "date", "sum_click"),
    "assessments": ("code_module", "code_presentation", "id_assessment", "date", "weight"),
    "student_assessment": ("id_assessment", "id_student", "date_submitted"),
    "score_log": ("model", "split", "fold", "code_module", "code_presentation", "id_student", "probability"),
    "paper_text": ("doc_id", "text"),
    "paper_catalog": ("doc_id", "title"),
}
# Columns read when present.
OPTIONAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "student_registration": ("date_unregistration",),
    "vle": ("recommended", "week_from", "week_to"),
    "student_vle": ("load_ts",),
    "assessments": ("assessment_type",),
    "student_assessment": ("is_banked", "score"),
    "score_log": ("scored_at",),
    "paper_text": ("doi", "metadata_title", "metadata_author"),
    "paper_catalog": ("section", "year", "venue"),
}

COURSE_TABLES = ("student_info", "student_registration", "vle", "student_vle", "assessments", "student_assessment")


def select_known(df: DataFrame, name: str) -> DataFrame:
    """Keep the required and optional columns of table ``name``; fail if a required one is missing."""
    present = set(df.columns)
    missing = [c for c in REQUIRED_COLUMNS[name] if c not in present]
    if missing:
        raise ValueError(f"table {name} lacks required columns {missing}")
    cols = list(REQUIRED_COLUMNS[name]) + [c for c in OPTIONAL_COLUMNS.get(name, ()) if c in present]
    return df.select(*cols)


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` and keep its known columns."""
    return select_known(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"), name)


@dataclass(frozen=True)
class CourseTables:
    """The six inputs of the feature build."""

    student_info: DataFrame
    student_registration: DataFrame
    vle: DataFrame
    student_vle: DataFrame
    assessments: DataFrame
    student_assessment: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in COURSE_TABLES}


def load_course_tables(spark: SparkSession, folder: str) -> CourseTables:
    """Read the six course tables stored as Parquet under ``folder``."""
    return CourseTables(**{n: load_table(spark, folder, n) for n in COURSE_TABLES})
