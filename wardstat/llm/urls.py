"""URL filter: host and path rules, then a logistic regression on hashed character n-grams."""

from __future__ import annotations

import string
import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wardstat.llm.url_labels import labelled_urls
from wardstat.session import shared_root

#: Length of the character n-grams, and the number of hashed features.
NGRAMS = (3, 4)
FEATURES = 1 << 15


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _ngrams(text: Column, mark: str) -> Column:
    """Character n-grams of a text with its ends marked, each with ``mark`` in front."""
    edged = F.concat(F.lit("^"), text, F.lit("$"))

    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(edged) - n + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.concat(F.lit(mark), F.substring(edged, start, F.lit(n))))

    return F.flatten(F.array(*(of_length(n) for n in NGRAMS)))


def _with_ngrams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("_ngrams", F.concat(_ngrams(F.col("host"), "h"), _ngrams(F.col("path"), "p")))


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit the filter on a table of ``url`` and ``blocked`` (1 or 0); rows with a NULL are left out."""
    rows = labelled.dropna(subset=["url", "blocked"]).select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("blocked").cast("double").alias("_label")
    ).coalesce(1)
    stages = [
        HashingTF(inputCol="_ngrams", outputCol="_features", numFeatures=FEATURES, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_probability",
                           rawPredictionCol="_raw", predictionCol="_prediction", regParam=1e-4, maxIter=50, standardization=False),
    ]
    fitted = Pipeline(stages=stages).fit(_with_ngrams(rows))
    # A fitted model keeps its training summary, and with that the session, which can't be sent to executors
    # once a job has observed metrics. The stored model has no summary.
    path = f"{shared_root(labelled.sparkSession)}/scratch/url-model-{uuid.uuid4().hex}"
    fitted.save(path)
    return PipelineModel.load(path)


def shipped_labels(spark: SparkSession) -> DataFrame:
    """The labelled URLs that come with the package."""
    return spark.createDataFrame(labelled_urls(), "url string, blocked int")


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule ``host/path`` that fits: the same host or a subdomain of it, and a path that starts like the rule's."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def judge_urls(urls: DataFrame, model: PipelineModel, allow: Sequence[str] = (), block: Sequence[str] = (),
               threshold: float = 0.5) -> DataFrame:
    """Judge every row's ``url``.

    Adds ``host``, ``path``, ``rule`` (the longest fitting rule, else NULL), ``verdict``
    (``allow`` or ``block``: the rule's, else the model's) and ``blocked_score``, the
    model's probability. A NULL url, or one without ``://``, has an empty host and path
    and is judged by the model like any other. Repeated rows are judged alike. Columns
    of the same names are replaced.
    """
    if clash := set(allow) & set(block):
        raise ValueError(f"rules both allowed and blocked: {sorted(clash)}")
    kept = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict", "blocked_score")]
    # Packed, so that their names can't clash with the model's columns.
    parts = urls.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("_row"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    scored = model.transform(_with_ngrams(parts)).withColumn("blocked_score", vector_to_array("_probability")[1])
    rule = matching_rule(F.col("host"), F.col("path"), [*allow, *block])
    by_model = F.when(F.col("blocked_score") >= threshold, "block").otherwise("allow")
    verdict = F.when(F.col("rule").isin(*block), "block").when(F.col("rule").isNotNull(), "allow").otherwise(by_model)
    return scored.withColumn("rule", rule).withColumn("verdict", verdict).select(
        "_row.*", "host", "path", "rule", "verdict", "blocked_score"
    )
