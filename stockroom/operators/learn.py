"""Learn supply vs medicine from product names (replacing hand-kept keyword lists).

Names are lower-cased and trimmed first, so case and outer white space never
change a prediction.  Features are hashed word tokens and character
trigrams; the model is a logistic regression trained with MLlib, so both
training and scoring run on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.text import trim_ws

HASH_FEATURES = 1 << 14


def name_text(nome: Column) -> Column:
    return F.lower(trim_ws(nome))


def held_out(id_col: Column) -> Column:
    """Rows whose id ends in hexadecimal digit 0, 1 or 2 are held out for evaluation."""
    return F.lower(F.substring(id_col, -1, 1)).isin("0", "1", "2")


def type_pipeline() -> Pipeline:
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}%]+", toLowercase=False)
    chars = RegexTokenizer(inputCol="_padded", outputCol="_chars", pattern="", gaps=True, toLowercase=False, minTokenLength=1)
    trigrams = NGram(n=3, inputCol="_chars", outputCol="_tri")
    tf_words = HashingTF(inputCol="_words", outputCol="_fw", numFeatures=HASH_FEATURES)
    tf_tri = HashingTF(inputCol="_tri", outputCol="_ft", numFeatures=HASH_FEATURES)
    features = VectorAssembler(inputCols=["_fw", "_ft"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001, elasticNetParam=0.0)
    return Pipeline(stages=[words, chars, trigrams, tf_words, tf_tri, features, lr])


def _prepare(products: DataFrame) -> DataFrame:
    p = products.filter(F.col("nome").isNotNull()).withColumn("_text", name_text(F.col("nome")))
    return p.withColumn("_padded", F.concat(F.lit(" "), F.col("_text"), F.lit(" "))).withColumn(
        "label", (F.col("tipo") == "material").cast("double")
    )


def learn_product_type(products: DataFrame) -> DataFrame:
    """Train on the kept rows and predict the held-out ones: id, previsto, probabilidade_material."""
    data = _prepare(products)
    train = data.filter(~held_out(F.col("id")))
    test = data.filter(held_out(F.col("id")))
    model = type_pipeline().fit(train)
    scored = model.transform(test)
    p = vector_to_array("probability")[1]
    return scored.select(
        "id",
        F.when(p > 0.5, F.lit("material")).otherwise(F.lit("medicamento")).alias("previsto"),
        p.alias("probabilidade_material"),
    )
