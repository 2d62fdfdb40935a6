"""Where outlets stand politically, estimated from the words they share with outlets of known position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presspanel.plans.text import words


def outlet_positions(corpus: DataFrame, ideology: DataFrame) -> DataFrame:
    """Per publication, the mean score of its words; a word's score is the mean position of the outlets that use it.

    That mean is weighted by the word's share of each outlet's words, so outlets that
    print much do not count for more. Words that no outlet of known position uses have no
    score. Articles without a publication are left out.
    """
    used = (corpus.where(F.col("publication").isNotNull()).select("publication", F.explode(words("text")).alias("word"))
            .groupBy("publication", F.lower("word").alias("term")).agg(F.count("*").alias("n")))
    sizes = (used.groupBy("publication").agg(F.sum("n").alias("n_words"))
             .join(ideology.select("publication", "position"), "publication", "left"))
    share = F.col("n") / F.col("n_words")
    scores = (used.join(sizes.where(F.col("position").isNotNull()), "publication").groupBy("term")
              .agg((F.sum(F.col("position") * share) / F.sum(share)).alias("score")))
    scored = (used.join(scores, "term").groupBy("publication")
              .agg(F.sum("n").alias("n_scored"), (F.sum(F.col("n") * F.col("score")) / F.sum("n")).alias("estimate")))
    return sizes.join(scored, "publication", "left").select(
        "publication", "position", "n_words", F.coalesce("n_scored", F.lit(0).cast("long")).alias("n_scored"), "estimate")
