"""Which articles are political, learned from the sections that coders have marked.

A logistic regression over hashed words is fitted with Spark's machine-learning library.
Text, title and section names count as separate words, so that the model can judge sections
nobody has coded by what they print and by how they are called.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presspanel.plans.reports import INVENTORY_KEYS
from presspanel.plans.text import words

#: Buckets that words are hashed into, and the strength of the penalty on their weights.
BUCKETS, PENALTY, ITERATIONS = 1 << 17, 1e-4, 50
#: One in so many texts, or sections, is held out.
HELD_OUT = 5


def coded_articles(articles: DataFrame, review: DataFrame) -> DataFrame:
    """The articles with ``coded``: 1 if coders marked their section political, 0 if not political, else null.

    Sections match on publication, section, subsection and page prefix, null equal to null;
    1 wins where review rows differ.
    """
    marks = (review.where(F.col("pol").isin(0, 1)).groupBy(*[F.col(k).alias(f"__{k}") for k in INVENTORY_KEYS])
             .agg(F.max("pol").cast("int").alias("coded")))
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in INVENTORY_KEYS]
    return articles.join(marks, same, "left").select(*articles.columns, "coded")


def _one_in(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(HELD_OUT)) == 0


def with_features(coded: DataFrame) -> DataFrame:
    """Keep keys and ``coded``, and add the words to learn from and the two ways of holding out.

    ``held_out`` follows from title and text, so that copies stay together; ``new_section``
    follows from the section.
    """
    def marked(mark: str, column: str) -> Column:
        return F.transform(words(F.lower(F.coalesce(column, F.lit("")))), lambda word: F.concat(F.lit(mark), word))

    known = F.col("coded").isNotNull()
    tokens = F.concat(marked("", "text"), marked("title ", "title"), marked("section ", "section"),
                      marked("section ", "subsection"), marked("page ", "page_section_prefix"))
    return coded.select("file_name", "art_no", "coded", (known & _one_in("title", "text")).alias("held_out"),
                        (known & _one_in(*INVENTORY_KEYS)).alias("new_section"), tokens.alias("tokens"))


def fit_political(examples: DataFrame) -> PipelineModel | float | None:
    """The model fitted to ``tokens`` and ``coded``; a constant if all are of one class, None without examples."""
    classes = [row.coded for row in examples.select("coded").distinct().collect()]
    if len(classes) < 2:
        return float(classes[0]) if classes else None
    return Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="counts", numFeatures=BUCKETS),
        Normalizer(inputCol="counts", outputCol="features"),
        LogisticRegression(labelCol="coded", regParam=PENALTY, maxIter=ITERATIONS, standardization=False),
    ]).fit(examples)


def with_probability(articles: DataFrame, model: PipelineModel | float | None) -> DataFrame:
    """Add ``p_political``, null only if there was nothing to learn from."""
    if not isinstance(model, PipelineModel):
        return articles.withColumn("p_political", F.lit(model).cast("double"))
    return model.transform(articles).select(*articles.columns, vector_to_array("probability")[1].alias("p_political"))


def hit_rate(scored: DataFrame, test: str) -> DataFrame:
    """How many coded articles of a ``test`` are classified rightly, beside always naming the commoner class."""
    right = F.count_if((F.col("p_political") >= 0.5) == (F.col("coded") == 1))
    commoner = F.greatest(F.count_if(F.col("coded") == 1), F.count_if(F.col("coded") == 0))
    return scored.agg(F.count("*").alias("n"), right.alias("n_right"), commoner.alias("n_commoner")).select(
        F.lit(test).alias("test"), "n", "n_right", F.try_divide("n_right", "n").alias("share_right"),
        F.try_divide("n_commoner", "n").alias("share_commoner"))
