"""URL filter: host and path rules first, then a logistic regression on hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasket.session import scratch_dir

GRAMS = (3, 4, 5)
FEATURES = 1 << 14


@dataclass(frozen=True)
class Rule:
    """``host`` and its subdomains, for paths that start with ``path``, get ``verdict``."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
         Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"))


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _grams(host: Column, path: Column) -> Column:
    text = F.concat(F.lit("^"), host, F.lit("|"), path, F.lit("$"))

    def of(n: int) -> Column:  # Spark's functions take a lambda's second parameter for an index, so n is bound here
        every = F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: F.substring(text, i, F.lit(n)))
        return F.when(F.length(text) >= n, every).otherwise(F.array().cast("array<string>"))

    return F.concat(*map(of, GRAMS))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier to a small table of ``url`` and ``label`` (1: block); null labels are left out."""
    rows = labelled.where("label is not null").select(
        _grams(*parts(F.col("url"))).alias("grams"), F.col("label").cast("double").alias("label")).coalesce(1)
    model = Pipeline(stages=[
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=40)]).fit(rows)
    # A fitted model holds on to its session, which can't be sent to executors once it has observed a write.  A stored one doesn't.
    path = scratch_dir(labelled.sparkSession, "url-filter")
    model.save(path)
    return PipelineModel.load(path)


def judge(pages: DataFrame, model: PipelineModel, rules: tuple[Rule, ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_probability`` for every row of ``pages`` (``page_id``, ``url``).

    The longest rule that fits decides, else the classifier: ``block`` from
    ``threshold`` on.  A null URL or one without ``://`` has an empty host and
    path, which no rule fits.  ``rules`` is a short list, tested one by one.
    Repeated rows each give a row; other columns are ignored; an empty table
    gives no rows.
    """
    host, path = parts(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    order = sorted(rules, key=lambda r: -len(str(r)))
    fits = [((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path) for r in order]

    def first(values: list[str]) -> Column:
        return F.coalesce(*[F.when(fit, F.lit(v)) for fit, v in zip(fits, values)], F.lit(None).cast("string"))

    scored = model.transform(split.withColumn("grams", _grams(F.col("host"), F.col("path"))))
    chance = vector_to_array("probability")[1]
    return scored.select("page_id", "host", "path", first([str(r) for r in order]).alias("rule"),
                         F.coalesce(first([r.verdict for r in order]),
                                    F.when(chance >= threshold, "block").otherwise("allow")).alias("verdict"),
                         chance.alias("block_probability"))
