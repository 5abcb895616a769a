"""Whether the early warning treats groups of students alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlysignal.config import KEY
from earlysignal.operators.evaluation import BEST_THRESHOLD_SQL, SCORES_CTE

SENSITIVE = ("gender", "region", "imd_band", "disability")


def fairness_audit(scores: DataFrame, student_info: DataFrame, best: DataFrame, attributes: Sequence[str] = SENSITIVE) -> DataFrame:
    """Missed at-risk students, false alarms and calibration per model, attribute and value, over the test scores.

    A row is flagged below its model's tuned threshold, and at risk when its outcome is unfavourable. NULL is a value
    of its own; a share of no rows is NULL. The overall shares are those of all of the model's rows.
    """
    tuned = F.broadcast(best.select("model", "threshold"))  # one row per model
    flagged = scores.where("split = 'test'").join(tuned, "model").withColumn("flagged", F.col("probability") < F.col("threshold"))
    people = flagged.join(student_info.select(*KEY, *attributes), list(KEY))
    values = F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes]))
    sums = people.select("model", "flagged", "target", "probability", values).groupBy("model", "attribute", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("target") == 0).alias("at_risk"),
        F.count_if("flagged").alias("flags"), F.count_if(F.col("flagged") & (F.col("target") == 0)).alias("caught"), F.avg("probability").alias("mean_probability"))
    missed, good, alarms = F.col("at_risk") - F.col("caught"), F.col("rows") - F.col("at_risk"), F.col("flags") - F.col("caught")
    whole = sums.groupBy("model", "attribute").agg(
        F.try_divide(F.sum(missed), F.sum("at_risk")).alias("overall_missed_share"), F.try_divide(F.sum(alarms), F.sum(good)).alias("overall_false_alarm_share"))
    return sums.join(F.broadcast(whole), ["model", "attribute"]).select(  # one row per model and attribute
        "model", "attribute", "value", "rows", "at_risk", (F.col("flags") / F.col("rows")).alias("flagged_share"),
        F.try_divide(missed, F.col("at_risk")).alias("missed_share"), F.try_divide(alarms, good).alias("false_alarm_share"),
        "mean_probability", (good / F.col("rows")).alias("favourable_share"), "overall_missed_share", "overall_false_alarm_share")


_SHARES = "avg(CAST(NOT flagged AS INTEGER)) FILTER (target = 0) AS {0}missed_share, avg(CAST(flagged AS INTEGER)) FILTER (target = 1) AS {0}false_alarm_share"

FAIRNESS_AUDIT_SQL = f"""WITH {SCORES_CTE}, b AS ({BEST_THRESHOLD_SQL}),
f AS (SELECT s.*, probability < threshold AS flagged, gender, region, imd_band, disability
      FROM s JOIN b USING (model) JOIN student_info USING (code_module, code_presentation, id_student) WHERE split = 'test'),
v AS ({" UNION ALL ".join(f"SELECT model, '{a}' AS attribute, {a} AS value, flagged, target, probability FROM f" for a in SENSITIVE)}),
o AS (SELECT model, {_SHARES.format("overall_")} FROM f GROUP BY model)
SELECT model, attribute, value, count(*) AS rows, count(*) FILTER (target = 0) AS at_risk, avg(CAST(flagged AS INTEGER)) AS flagged_share,
  {_SHARES.format("")}, avg(probability) AS mean_probability, avg(target) AS favourable_share,
  any_value(overall_missed_share) AS overall_missed_share, any_value(overall_false_alarm_share) AS overall_false_alarm_share
FROM v JOIN o USING (model) GROUP BY model, attribute, value"""
