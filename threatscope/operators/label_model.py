"""A model of the sensor's threat label, for rows without a trusted label.

Rows whose label is exactly ``benign``, ``suspicious`` or ``malicious`` train
the model; rows with a NULL label or a variant (``Malicious``,
``' malicious'``, ``unknown``) get a predicted label. Features are built with
built-in expressions and ML feature transformers only, so the whole pipeline
runs in the JVM: normalized coded fields, the four signature flags, the log
of the byte count, and hashed tokens of the agent, the path and the sender's
/24 network. The classifier is a multinomial logistic regression, trained by
distributed gradient aggregation; its size depends on the hashed feature
space, not on the number of rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatscope.operators.classify import classify_attacks
from threatscope.session import shared_table
from threatscope.sources.schema import FLAG_COLUMNS, LOG_COLUMNS

TRUSTED_LABELS = ("benign", "suspicious", "malicious")
# A task reads at most about 32 files, as Spark counts 4 of its 128 MB for opening each.
ROWS_PER_FILE = 50_000
_CODED = ("protocol", "action", "log_type")


def _norm(c: Column) -> Column:
    return F.coalesce(F.lower(F.trim(c)), F.lit("missing"))


def label_features(logs: DataFrame) -> DataFrame:
    """Model inputs derived from the ten log columns (per-row projection)."""
    classified = classify_attacks(logs) if "attack_type" not in logs.columns else logs
    b = F.col("bytes_transferred")
    network = F.regexp_extract(F.coalesce(F.col("source_ip"), F.lit("")), r"^(\d+\.\d+\.\d+)\.", 1)
    text = F.concat_ws(
        " ",
        F.coalesce(F.col("user_agent"), F.lit("agent_missing")),
        F.coalesce(F.col("request_path"), F.lit("path_missing")),
        F.concat(F.lit("net_"), network),
    )
    return classified.withColumns(
        {
            **{f"_{c}": _norm(F.col(c)) for c in _CODED},
            **{f"_{f}": F.coalesce(F.col(f), F.lit(-1)).cast("double") for f in FLAG_COLUMNS},
            "_log_bytes": F.when(b > 0, F.log1p(b)).otherwise(F.lit(0.0)),
            "_bytes_missing": b.isNull().cast("double"),
            "_hour": F.hour(F.to_utc_timestamp(F.col("timestamp"), F.current_timezone())).cast("double"),
            "_text": text,
        }
    ).fillna({"_hour": -1.0})


def _text_stages(num_features: int) -> list:
    tokens = RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^0-9A-Za-z_]+", toLowercase=True)
    return [tokens, HashingTF(inputCol="_tokens", outputCol="_text_vec", numFeatures=num_features)]


def _model_stages(max_iter: int, reg: float) -> list:
    indexers = [StringIndexer(inputCol=f"_{c}", outputCol=f"_{c}_idx", handleInvalid="keep") for c in _CODED]
    encoder = OneHotEncoder(inputCols=[f"_{c}_idx" for c in _CODED], outputCols=[f"_{c}_vec" for c in _CODED], handleInvalid="keep")
    label = StringIndexer(inputCol="threat_label", outputCol="_label", stringOrderType="alphabetAsc")
    assembled = VectorAssembler(
        inputCols=[f"_{c}_vec" for c in _CODED] + [f"_{f}" for f in FLAG_COLUMNS] + ["_log_bytes", "_bytes_missing", "_hour", "_text_vec"],
        outputCol="_features",
    )
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial", maxIter=max_iter, regParam=reg)
    return [*indexers, encoder, label, assembled, lr]


def threat_label_pipeline(num_features: int = 1 << 12, max_iter: int = 10, reg: float = 0.001) -> Pipeline:
    """Text hashing, coded-field encoding, feature assembly and the classifier."""
    return Pipeline(stages=_text_stages(num_features) + _model_stages(max_iter, reg))


def trusted_rows(logs: DataFrame) -> DataFrame:
    """Rows whose label is exactly one of the three trusted labels."""
    return logs.where(F.col("threat_label").isin(*TRUSTED_LABELS))


def untrusted_rows(logs: DataFrame) -> DataFrame:
    """Rows whose label is NULL or anything but a trusted label."""
    return logs.where(~F.coalesce(F.col("threat_label").isin(*TRUSTED_LABELS), F.lit(False)))


def holdout_split(logs: DataFrame, test_percent: int = 20) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by a hash of the row, independent of partitioning."""
    bucket = F.pmod(F.xxhash64(*LOG_COLUMNS), F.lit(100))
    return logs.where(bucket >= test_percent), logs.where(bucket < test_percent)


def train_threat_label_model(logs: DataFrame, num_features: int = 1 << 12, max_iter: int = 10, reg: float = 0.001) -> PipelineModel:
    """Fit the pipeline on the rows whose label is trusted.

    The featurized training rows are stored for the duration of the fit:
    the indexers and every optimizer iteration read them, and the signature
    regexes would otherwise run again on each pass. Text is hashed before
    storing, so the table holds sparse vectors rather than long strings. They
    take many times more room in memory than in files, so files are kept small
    for each task to hold a bounded number of rows.
    """
    text = _text_stages(num_features)
    features = label_features(trusted_rows(logs))
    for stage in text:
        features = stage.transform(features)
    features = features.select(
        "threat_label", *[f"_{c}" for c in _CODED], *[f"_{f}" for f in FLAG_COLUMNS], "_log_bytes", "_bytes_missing", "_hour", "_text_vec"
    )
    with shared_table(features, "label-features", ROWS_PER_FILE) as features:
        fitted = Pipeline(stages=_model_stages(max_iter, reg)).fit(features)
        return PipelineModel(stages=text + fitted.stages)


def predict_threat_labels(model: PipelineModel, logs: DataFrame) -> DataFrame:
    """The ten log columns plus ``predicted_label`` and its ``confidence``."""
    label_stage = next(s for s in model.stages if getattr(s, "getOutputCol", lambda: None)() == "_label")
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=label_stage.labels)
    scored = to_text.transform(model.transform(label_features(logs)))
    return scored.select(
        *LOG_COLUMNS,
        "predicted_label",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def label_accuracy(predictions: DataFrame) -> DataFrame:
    """One row: rows scored, accuracy, and the share of the most common label."""
    per_label = predictions.groupBy("threat_label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted_label") == F.col("threat_label")).alias("hits")
    )
    return per_label.agg(
        F.sum("n").alias("rows"),
        (F.sum("hits") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("majority_share"),
    )
