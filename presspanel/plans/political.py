"""Political coverage: the cleaned corpus of political texts and its tone by outlet and panel wave."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presspanel.functions.dates import to_day
from presspanel.functions.text import edge_paragraphs, has_visible_text, strip_urls, text_fingerprint
from presspanel.plans.reports import boilerplate_paragraphs, in_political_sections
from presspanel.plans.text import section_key, words

#: An edge paragraph that an outlet prints at least this often is boilerplate.
LEAST_BOILERPLATE = 10


def political_corpus(articles: DataFrame, review: DataFrame, outlets: DataFrame,
                     min_n: int = LEAST_BOILERPLATE) -> DataFrame:
    """Texts of political articles without copies, outlet boilerplate and web addresses.

    Of equal articles (title, publication, date and text) the one with the smallest
    ``(file_name, art_no)`` stays. The first and last paragraphs that the same
    publication prints there ``min_n`` times or more, counted over all articles, are
    dropped, except from texts of one paragraph. Articles left without visible text go.
    """
    political = in_political_sections(articles, review)
    first = (political.groupBy("title", "publication", "date", text_fingerprint("text").alias("__text"))
             .agg(F.min(F.struct("file_name", "art_no")).alias("f")).select("f.*"))
    texts = political.join(first, ["file_name", "art_no"], "left_semi")
    boilerplate = (boilerplate_paragraphs(articles).where(F.col("n") >= min_n)
                   .select(F.col("publication").alias("__pub"), F.col("pos").alias("__pos"), F.col("text").alias("__par")))
    edges = texts.select("file_name", "art_no", "publication", F.inline(edge_paragraphs("text")).alias("pos", "par"))
    dropped = (edges.join(boilerplate, edges.publication.eqNullSafe(F.col("__pub")) & (edges.pos == F.col("__pos"))
                          & (edges.par == F.col("__par")), "left_semi")
               .groupBy("file_name", "art_no")
               .agg(F.count_if(F.col("pos") == "first").cast("int").alias("__first"),
                    F.count_if(F.col("pos") == "last").cast("int").alias("__last")))
    lines, start = F.split("text", "\n"), F.coalesce("__first", F.lit(0))
    rest = F.slice(lines, start + 1, F.size(lines) - start - F.coalesce("__last", F.lit(0)))
    return (texts.join(dropped, ["file_name", "art_no"], "left")
            .withColumn("text", strip_urls(F.array_join(rest, "\n"))).where(has_visible_text("text"))
            .join(outlets.select("publication", "pub"), "publication", "left")
            .select("file_name", "art_no", "title", "publication", "pub", section_key().alias("sec"), "date", "text"))


def article_sentiment(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``sentiment``: the mean polarity of the words of ``text`` that the lexicon has, null if it has none.

    A word takes the polarity of its own spelling, else that of its lower-case
    form in any spelling; a word listed several times has the mean of them.
    """
    exact = lexicon.groupBy("word").agg(F.avg("polarity").alias("__exact"))
    folded = lexicon.groupBy(F.lower("word").alias("__lower")).agg(F.avg("polarity").alias("__folded"))
    counted = (texts.select("file_name", "art_no", F.explode(words("text")).alias("word"))
               .groupBy("file_name", "art_no", "word").count().withColumn("__lower", F.lower("word")))
    polarity = F.coalesce("__exact", "__folded")
    scores = (counted.join(exact, "word", "left").join(folded, "__lower", "left").where(polarity.isNotNull())
              .groupBy("file_name", "art_no")
              .agg((F.sum(polarity * F.col("count")) / F.sum("count")).alias("sentiment")))
    return texts.join(scores, ["file_name", "art_no"], "left")


def outlet_sentiment(scored: DataFrame, ideology: DataFrame) -> DataFrame:
    """Per publication: articles, those with a score, mean sentiment and the outlet's position (1 left to 5 right)."""
    return (scored.groupBy("publication")
            .agg(F.count("*").alias("n_articles"), F.count("sentiment").alias("n_scored"),
                 F.avg("sentiment").alias("sentiment"))
            .join(ideology.select("publication", "position"), "publication", "left"))


def coverage_by_wave(scored: DataFrame, starts: DataFrame) -> DataFrame:
    """Articles and mean sentiment per publication between the starts of consecutive panel waves.

    ``starts`` has one row per wave (``wave``, ``start``). The period of a wave runs
    from the start of the wave numbered one lower up to the day before its own start.
    """
    earlier = starts.select((F.col("wave") + 1).alias("wave"), F.col("start").alias("period_start"))
    periods = (starts.withColumnRenamed("start", "period_end").join(earlier, "wave")
               .where("period_start is not null and period_end is not null"))
    # A handful of periods: one row for each wave.
    within = (F.col("date") >= F.col("period_start")) & (F.col("date") < F.col("period_end"))
    return (scored.join(F.broadcast(periods), within).groupBy("wave", "publication", "period_start", "period_end")
            .agg(F.count("*").alias("n_articles"), F.avg("sentiment").alias("sentiment"))
            .select("wave", "publication", "period_start", "period_end", "n_articles", "sentiment"))


def article_tone(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``file_name``, ``art_no``, ``date`` and ``tone``: the mean polarity of all words that the lexicon lists.

    Words are compared in lower case; a word listed several times has the mean of its
    rows. Texts without listed words have a null tone.
    """
    listed = lexicon.groupBy(F.lower("word").alias("word")).agg(F.avg("polarity").alias("__polarity"))
    found = texts.select("file_name", "art_no", "date", F.explode_outer(words(F.lower("text"))).alias("word"))
    return (found.join(listed, "word", "left").groupBy("file_name", "art_no", "date")
            .agg(F.avg("__polarity").alias("tone")))


def interview_coverage(tones: DataFrame, waves: Mapping[int, DataFrame], days: int = 7) -> DataFrame:
    """Articles and their mean tone in the ``days`` days before each interview, the day itself excluded.

    Articles are first summed up by day. Every day then counts towards the interview days
    that follow it, which leaves one row per interview day to look up, however many articles
    and respondents there are. Interviews without a readable day have nulls; days without
    articles have 0 and no tone.
    """
    daily = (tones.where(F.col("date").isNotNull()).groupBy("date")
             .agg(F.count("*").alias("n"), F.sum("tone").alias("total"), F.count("tone").alias("n_toned")))
    before = (daily.select("*", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("lag"))
              .groupBy(F.date_add("date", F.col("lag")).alias("interview_day"))
              .agg(F.sum("n").alias("n"), F.try_divide(F.sum("total"), F.sum("n_toned")).alias("tone")))
    interviews = reduce(DataFrame.unionByName, [
        wave.select(F.lit(number).alias("wave"), "lfdn", to_day(f"kp{number}_datetime").alias("interview_day"))
        for number, wave in sorted(waves.items())])
    # One row per calendar day.
    found = interviews.join(F.broadcast(before), "interview_day", "left")
    return found.select("wave", "lfdn", "interview_day",
                        F.when(F.col("interview_day").isNotNull(), F.coalesce("n", F.lit(0))).alias("n_articles"), "tone")
