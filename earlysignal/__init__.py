"""earlysignal: early-outcome analytics on Spark.

Turns course enrolment, registration, click-log and assessment tables into a
per-enrolment feature table for an observation window, audits and profiles it,
trains logistic and boosted-tree classifiers with Spark MLlib and evaluates
them with exact metrics. Every operator takes and returns DataFrames.
"""

from earlysignal.config import FeatureConfig

__all__ = ["FeatureConfig"]
