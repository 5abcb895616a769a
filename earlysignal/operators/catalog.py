"""Feature catalog: a descriptive row per feature joined to computed quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlysignal.config import ACTIVITY_GROUPS, DEFAULT_CONFIG, FeatureConfig
from earlysignal.operators.profiling import FLAG_COLUMNS, quartile_stats

AT_ENROLMENT = "known at enrolment"
IN_WINDOW = "known by the end of the observation window"
AFTER_COURSE = "known only after the course ends"


def feature_specs(cfg: FeatureConfig = DEFAULT_CONFIG) -> list[tuple[str, str, str, str, str]]:
    """(feature, source_table, definition, availability, leakage_risk) for every feature-table column."""
    s = cfg.suffix
    w = f"days {cfg.window_start} to {cfg.window_end}"
    specs = [
        ("code_module", "student_info", "Course module code; first part of the cohort", AT_ENROLMENT, "low"),
        ("code_presentation", "student_info", "Presentation (run) of the module; second part of the cohort",
         AT_ENROLMENT, "low"),
        ("id_student", "student_info", "Student identifier; identifies, never predicts", AT_ENROLMENT, "none"),
        ("gender", "student_info", "Gender as recorded at enrolment", AT_ENROLMENT, "low"),
        ("region", "student_info", "Home region of the student", AT_ENROLMENT, "low"),
        ("highest_education", "student_info", "Highest prior qualification", AT_ENROLMENT, "low"),
        ("imd_band", "student_info", "Deprivation band of the home area; '?' and NULL when unknown", AT_ENROLMENT,
         "low"),
        ("age_band", "student_info", "Age group", AT_ENROLMENT, "low"),
        ("num_of_prev_attempts", "student_info", "Earlier attempts at the same module", AT_ENROLMENT, "low"),
        ("studied_credits", "student_info", "Credits the student is taking in total", AT_ENROLMENT, "low"),
        ("disability", "student_info", "Declared disability flag", AT_ENROLMENT, "low"),
        ("final_result", "student_info", "Final outcome of the enrolment", AFTER_COURSE, "high"),
        ("binary_target", "student_info", "Favourable (Pass, Distinction) or Unfavourable outcome", AFTER_COURSE,
         "high"),
        ("target", "student_info", "1 for a favourable outcome, else 0; the label to predict", AFTER_COURSE, "high"),
        ("date_registration", "student_registration", "Registration day relative to course start; NULL if unknown",
         AT_ENROLMENT, "medium: may fall after the window"),
        ("registered_before_start_days", "student_registration", "Days registered before the course started",
         AT_ENROLMENT, "low"),
        ("late_registration_flag", "student_registration", "1 if the student registered after the course started",
         AT_ENROLMENT, "medium: may fall after the window"),
        (f"total_clicks{s}", "student_vle", f"Clicks on course resources over {w}", IN_WINDOW, "low"),
        (f"first_activity_day{s}", "student_vle", f"First day with a click row in {w}; NULL without one", IN_WINDOW,
         "low"),
        (f"active_days{s}", "student_vle", f"Distinct days with a click row in {w}", IN_WINDOW, "low"),
        (f"unique_sites{s}", "student_vle", f"Distinct resources clicked in {w}", IN_WINDOW, "low"),
        (f"recommended_clicks{s}", "student_vle, vle", f"Clicks on recommended resources in {w}", IN_WINDOW, "low"),
    ]
    for g in ACTIVITY_GROUPS:
        label = "resources of no listed type" if g == "other_activity" else f"{g} resources"
        specs.append((f"{g}_clicks{s}", "student_vle, vle", f"Clicks on {label} in {w}", IN_WINDOW, "low"))
    specs += [
        (f"clicks_per_active_day{s}", "student_vle", "Window clicks divided by active days; 0 without activity",
         IN_WINDOW, "low"),
        (f"days_since_last_activity{s}", "student_vle", "Days from the last active day to the window end",
         IN_WINDOW, "low"),
        (f"recommended_click_ratio{s}", "student_vle, vle", "Share of window clicks on recommended resources",
         IN_WINDOW, "low"),
        ("early_assessment_due_count", "assessments", f"Assessments of the cohort due in {w}", AT_ENROLMENT, "low"),
        (f"weighted_due_by{s}", "assessments", f"Total weight of assessments due in {w}", AT_ENROLMENT, "low"),
        ("early_assessment_submitted_count", "student_assessment, assessments",
         f"Distinct window-due assessments handed in during {w}", IN_WINDOW, "low"),
        ("on_time_submission_count", "student_assessment, assessments", "Window submissions made by the due day",
         IN_WINDOW, "low"),
        ("late_submission_count", "student_assessment, assessments", "Window submissions made after the due day",
         IN_WINDOW, "low"),
        ("mean_submission_delay_days", "student_assessment, assessments",
         "Mean days between due day and submission; negative means early", IN_WINDOW, "low"),
        (f"weighted_submitted_by{s}", "student_assessment, assessments", "Total weight of window submissions",
         IN_WINDOW, "low"),
        ("submitted_any_early_assessment", "student_assessment, assessments",
         "1 if any window-due assessment was handed in during the window", IN_WINDOW, "low"),
    ]
    return specs


def feature_catalog(
    features: DataFrame, repeats_removed: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One catalog row per feature-table column with missing, outlier and duplicate counts.

    ``repeats_removed`` is the one-row result of ``activity_duplicate_count``.
    Outliers are counted for numeric model columns other than 0/1 flags.
    """
    specs = [x for x in feature_specs(cfg) if x[0] in set(features.columns)]
    numeric = [c for c in cfg.numeric_model_columns() if c not in FLAG_COLUMNS and c in features.columns]
    q = quartile_stats(features, numeric)
    aggs = [F.count_if(F.col(c).isNull()).cast("bigint").alias(f"m_{c}") for c, *_ in specs]
    for c in numeric:
        q1, q3 = q[c]
        if q1 is None:
            aggs.append(F.lit(0).cast("bigint").alias(f"o_{c}"))
        else:
            lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            x = F.col(c).cast("double")
            aggs.append(F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).cast("bigint").alias(f"o_{c}"))
    dup_row = repeats_removed.first()
    dup = int(dup_row["repeats_removed"]) if dup_row is not None else 0
    wide = features.agg(*aggs)
    click_cols = set(cfg.activity_columns())
    structs = []
    for c, src, definition, avail, risk in specs:
        structs.append(F.struct(
            F.lit(c).alias("feature"), F.lit(src).alias("source_table"), F.lit(definition).alias("definition"),
            F.lit(avail).alias("availability"), F.lit(risk).alias("leakage_risk"),
            F.col(f"m_{c}").alias("missing_count"),
            (F.col(f"o_{c}") if c in numeric else F.lit(None).cast("bigint")).alias("outlier_count"),
            F.lit(dup if c in click_cols else 0).cast("bigint").alias("duplicate_rows_removed"),
        ))
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("'", "''") + "'"


def feature_catalog_sql(feature_sql: str, cfg: FeatureConfig = DEFAULT_CONFIG) -> str:
    """Reference SQL (DuckDB) of the catalog over the feature table given by ``feature_sql``."""
    numeric = [c for c in cfg.numeric_model_columns() if c not in FLAG_COLUMNS]
    click_cols = set(cfg.activity_columns())
    parts = []
    for c, src, definition, avail, risk in feature_specs(cfg):
        if c in numeric:
            out = (f"(SELECT count_if(CAST({c} AS DOUBLE) < q[1] - 1.5 * (q[2] - q[1]) OR "
                   f"CAST({c} AS DOUBLE) > q[2] + 1.5 * (q[2] - q[1])) FROM ft, "
                   f"(SELECT quantile_cont(CAST({c} AS DOUBLE), [0.25, 0.75]) AS q FROM ft) z)")
        else:
            out = "NULL"
        dup = "(SELECT repeats FROM dup)" if c in click_cols else "0"
        parts.append(
            f"SELECT {sql_text(c)} AS feature, {sql_text(src)} AS source_table, {sql_text(definition)} AS definition, "
            f"{sql_text(avail)} AS availability, {sql_text(risk)} AS leakage_risk, "
            f"CAST((SELECT count_if({c} IS NULL) FROM ft) AS BIGINT) AS missing_count, "
            f"CAST({out} AS BIGINT) AS outlier_count, CAST({dup} AS BIGINT) AS duplicate_rows_removed"
        )
    return (f"WITH ft AS ({feature_sql}),\n"
            "dup AS (SELECT coalesce(sum(c - 1), 0) AS repeats FROM (SELECT count(*) AS c FROM student_vle "
            f"WHERE date BETWEEN {cfg.window_start} AND {cfg.window_end} "
            "GROUP BY code_module, code_presentation, id_student, id_site, date, sum_click))\n"
            + "\nUNION ALL ".join(parts))
