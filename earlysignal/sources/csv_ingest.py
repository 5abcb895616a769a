"""Reading headed CSV exports of the course tables by column name.

Every column is read as text and then selected by its header name and cast
to the type it has in the source table, so column order and extra columns in
the files do not matter, and a missing required column fails at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earlysignal.sources.tables import COURSE_TABLES

# Headed CSV whose values survive a round trip: surrounding white space, quotes and line breaks are kept.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"',
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Column types of the six course tables.
COURSE_SCHEMAS: dict[str, str] = {
    "student_info": (
        "code_module STRING, code_presentation STRING, id_student BIGINT, gender STRING, region STRING, "
        "highest_education STRING, imd_band STRING, age_band STRING, num_of_prev_attempts BIGINT, "
        "studied_credits BIGINT, disability STRING, final_result STRING"),
    "student_registration": (
        "code_module STRING, code_presentation STRING, id_student BIGINT, date_registration STRING, "
        "date_unregistration STRING"),
    "vle": ("id_site BIGINT, code_module STRING, code_presentation STRING, activity_type STRING, week_from BIGINT, "
            "week_to BIGINT, recommended STRING"),
    "student_vle": ("code_module STRING, code_presentation STRING, id_student BIGINT, id_site BIGINT, date BIGINT, "
                    "sum_click BIGINT, load_ts TIMESTAMP"),
    "assessments": ("code_module STRING, code_presentation STRING, id_assessment BIGINT, assessment_type STRING, "
                    "date STRING, weight DOUBLE"),
    "student_assessment": ("id_assessment BIGINT, id_student BIGINT, date_submitted BIGINT, is_banked BIGINT, "
                           "score STRING"),
}


def _has_line_breaks_in_values(spark: SparkSession, path: str) -> bool:
    """Whether a value may hold a line break: its lines then have an odd number of quotes, or a carriage return."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return not spark.read.option("lineSep", "\n").text(path).where((line.contains('"') & (quotes % 2 == 1)) | line.contains("\r")).isEmpty()


def read_typed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one headed CSV folder and return table ``name`` with its declared column types.

    A file whose values hold line breaks has to be read by one task; others are read in parts.
    """
    schema = StructType.fromDDL(COURSE_SCHEMAS[name])
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", _has_line_breaks_in_values(spark, path)).option("inferSchema", False).csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV export of {name} at {path} lacks columns {missing}")
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_course_csv(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six course tables from ``{folder}/{table}`` CSV folders."""
    return {n: read_typed_csv(spark, f"{folder.rstrip('/')}/{n}", n) for n in COURSE_TABLES}
