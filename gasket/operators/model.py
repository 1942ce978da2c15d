"""The price model: one-hot features and a random forest regressor.

Training rows are last month's order lines of active customers.  Product
type, category and customer are one-hot encoded over all training rows
(every level kept, levels in ascending order), the rows are split by a hash
of a seed and the row key (the same rows land on the same side for any
partitioning), and a random forest is fitted on the training side.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gasket.operators.forest import Forest, grow
from gasket.operators.keyed import assign_ids
from gasket.operators.lookup import bounded
from gasket.session import reliable_checkpoint

KEY = ["orderid", "serialno"]
CATEGORIES = ["producttype", "productcategory", "customer"]
_SPLIT_BUCKETS = 1_000_000


def training_set(work_orders: DataFrame) -> DataFrame:
    """Active customers' lines: key, price as double, type, category and customer id text."""
    return (work_orders.where(F.col("customerstatus") == "Active")
            .select("orderid", "serialno", F.col("price").cast("double").alias("price"),
                    "producttype", "productcategory",
                    F.col("customerid").cast("string").alias("customer")))


def encoder(columns: list[str] = CATEGORIES) -> Pipeline:
    """MLlib's own indexing and one-hot encoding, for small level sets.

    Index each column's levels in ascending order and one-hot them into
    ``features``; a NULL value gets the extra index that the encoder then
    drops, so it sets no position in its block.  The indexer keeps every
    level on the driver; :func:`encode` does not.
    """
    idx = [f"_{c}_idx" for c in columns]
    vec = [f"_{c}_vec" for c in columns]
    return Pipeline(stages=[
        StringIndexer(inputCols=columns, outputCols=idx, stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True, handleInvalid="error"),
        VectorAssembler(inputCols=vec, outputCol="features"),
    ])


def encode(rows: DataFrame, columns: list[str] = CATEGORIES) -> DataFrame:
    """Key, ``features`` and ``price`` for every row, levels taken from all rows.

    Each column's distinct non-NULL values are numbered in ascending order
    by a distributed sort (so a column with millions of levels never passes
    through the driver) and joined back; NULL sets no position.  Only the
    level counts reach the driver.  The vector column carries no description
    of its positions, which would list every level in the plan.
    """
    out = rows = reliable_checkpoint(rows.select(*KEY, "price", *columns))
    size = 0
    for c in columns:
        levels = rows.select(c).where(F.col(c).isNotNull()).distinct()
        levels = assign_ids(levels, [c], size, f"_{c}_level")
        out = out.join(bounded(levels), c, "left")
        size += levels.count()
    ones = F.array_compact(F.array(*[F.col(f"_{c}_level") for c in columns]))
    return out.select(*KEY, _one_hot(ones, size).alias("features"), "price")


def _one_hot(ones: Column, size: int) -> Column:
    """A sparse vector with 1.0 at the ascending positions ``ones``.

    Spark has no expression that makes one, but its JSON reader knows the
    type; a Python function would spend far longer on loading MLlib in every
    worker than on the vectors.
    """
    parts = F.struct(F.lit(0).alias("type"), F.lit(size).alias("size"), ones.alias("indices"),
                     F.transform(ones, lambda _: F.lit(1.0)).alias("values"))
    return F.from_json(F.to_json(F.struct(parts.alias("v"))), T.StructType([T.StructField("v", VectorUDT())]))["v"]


def split(df: DataFrame, test: float = 0.33, seed: int = 42) -> DataFrame:
    """Adds ``side`` (``train`` or ``test``) from a hash of the seed and row key."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in KEY]), F.lit(_SPLIT_BUCKETS))
    side = F.when(bucket < int(test * _SPLIT_BUCKETS), F.lit("test")).otherwise(F.lit("train"))
    return df.withColumn("side", side)


def _ones() -> Column:
    """The positions that are set in ``features``."""
    vector = F.unwrap_udt("features")
    filled = F.filter(F.transform(vector["values"], lambda v, i: F.when(v != 0, i)), lambda i: i.isNotNull())
    return F.when(vector["type"] == 0, vector["indices"]).otherwise(filled).cast("array<bigint>")


def fit(train: DataFrame, trees: int = 100, depth: int = 5, seed: int = 42) -> Forest:
    """A random forest of ``price`` on one-hot ``features``; every split considers a third of them."""
    first = train.select("features").first()
    rows = train.select(_ones().alias("ones"), "price", F.xxhash64(F.lit(seed), *KEY).alias("row"))
    return grow(rows, first.features.size if first else 0, trees, depth, seed)


def predict(model: Forest, df: DataFrame) -> DataFrame:
    """Key, true price and predicted price."""
    return df.select(*KEY, "price", model.predict(_ones()).alias("prediction"))


def score(predictions: DataFrame) -> DataFrame:
    """``n_test`` and R² (1 - squared error / squared deviation from the mean price)."""
    sums = predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum((F.col("price") - F.col("prediction")) ** 2).alias("sse"),
        F.sum(F.col("price") ** 2).alias("s2"), F.sum("price").alias("s1"))
    sst = F.col("s2") - F.col("s1") * F.col("s1") / F.col("n_test")
    return sums.select(F.col("n_test").cast("long"), (F.lit(1.0) - F.col("sse") / sst).alias("r2"))


def describe_forest(spark, model: Forest, train_rows: int) -> DataFrame:
    """One row describing a fitted forest: trees, nodes, depth, features, training rows."""
    return spark.createDataFrame(
        [(model.trees, int((model.weight > 0).sum()), model.depth, model.features, int(train_rows))],
        "trees int, total_nodes int, max_depth int, features int, train_rows bigint")
