"""Settings shared by the operators: keys, observation window and vocabularies."""

from __future__ import annotations

from dataclasses import dataclass, field

# Identifiers of an enrolment and of a course presentation (cohort).
COHORT = ("code_module", "code_presentation")
KEY = ("code_module", "code_presentation", "id_student")

# Outcomes counted as the positive (favourable) class.
FAVOURABLE_OUTCOMES = ("Pass", "Distinction")
# Every outcome the enrolment table may legitimately carry.
KNOWN_OUTCOMES = ("Pass", "Distinction", "Fail", "Withdrawn")

# Resource types kept as their own activity group; anything else is "other_activity".
KNOWN_ACTIVITY_TYPES = ("forumng", "homepage", "oucontent", "quiz", "resource", "subpage", "url", "page")
OTHER_ACTIVITY = "other_activity"
# Pivot column order of the per-group click features.
ACTIVITY_GROUPS = (
    "forumng", "homepage", "other_activity", "oucontent", "page", "quiz", "resource", "subpage", "url",
)

# Demographic columns copied from the enrolment table.
DEMOGRAPHIC_COLUMNS = (
    "gender", "region", "highest_education", "imd_band", "age_band",
    "num_of_prev_attempts", "studied_credits", "disability",
)
# Text demographics that act as categories in models and segment reports.
SEGMENT_COLUMNS = ("gender", "region", "highest_education", "imd_band", "age_band", "disability")

# Columns never fed to a model: the student id and the outcome columns.
NON_MODEL_COLUMNS = ("id_student", "final_result", "binary_target", "target")
CATEGORICAL_MODEL_COLUMNS = (
    "code_module", "code_presentation", "gender", "region", "highest_education", "imd_band", "age_band",
    "disability",
)

DEFAULT_SEED = 42


@dataclass(frozen=True)
class FeatureConfig:
    """Observation window and vocabularies of the feature build.

    ``window_start`` and ``window_end`` are day offsets from course start, both
    included. The window sets the suffix of the windowed columns: days 0 to 27
    give ``_w4`` (four weeks).
    """

    window_start: int = 0
    window_end: int = 27
    favourable_outcomes: tuple[str, ...] = FAVOURABLE_OUTCOMES
    activity_types: tuple[str, ...] = KNOWN_ACTIVITY_TYPES
    activity_groups: tuple[str, ...] = field(default=ACTIVITY_GROUPS)

    @property
    def suffix(self) -> str:
        days = self.window_end - self.window_start + 1
        if self.window_start == 0 and days % 7 == 0:
            return f"_w{days // 7}"
        return f"_d{self.window_start}_{self.window_end}"

    def activity_columns(self) -> list[str]:
        """The 17 windowed click feature names, in table order."""
        s = self.suffix
        return (
            [f"total_clicks{s}", f"first_activity_day{s}", f"active_days{s}", f"unique_sites{s}",
             f"recommended_clicks{s}"]
            + [f"{g}_clicks{s}" for g in self.activity_groups]
            + [f"clicks_per_active_day{s}", f"days_since_last_activity{s}", f"recommended_click_ratio{s}"]
        )

    def due_columns(self) -> list[str]:
        return ["early_assessment_due_count", f"weighted_due_by{self.suffix}"]

    def submission_columns(self) -> list[str]:
        return [
            "early_assessment_submitted_count", "on_time_submission_count", "late_submission_count",
            "mean_submission_delay_days", f"weighted_submitted_by{self.suffix}", "submitted_any_early_assessment",
        ]

    def feature_columns(self) -> list[str]:
        """All feature-table columns in order (42 for the default window)."""
        return (
            list(KEY) + list(DEMOGRAPHIC_COLUMNS) + ["final_result", "binary_target", "target"]
            + ["date_registration", "registered_before_start_days", "late_registration_flag"]
            + self.activity_columns() + self.due_columns() + self.submission_columns()
        )

    def model_columns(self) -> list[tuple[str, str]]:
        """(column, role) for every model input, in table order."""
        out = []
        for c in self.feature_columns():
            if c in NON_MODEL_COLUMNS:
                continue
            out.append((c, "categorical" if c in CATEGORICAL_MODEL_COLUMNS else "numeric"))
        return out

    def numeric_model_columns(self) -> list[str]:
        return [c for c, r in self.model_columns() if r == "numeric"]

    def categorical_model_columns(self) -> list[str]:
        return [c for c, r in self.model_columns() if r == "categorical"]


DEFAULT_CONFIG = FeatureConfig()
