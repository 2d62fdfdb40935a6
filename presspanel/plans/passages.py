"""Text that an outlet prints again and again, wherever it stands in its articles.

Passages have no fixed length. Those of the least length are found first; a longer one is a
chain of them, each beginning a word after the one before. Articles with the same chains are
looked at once, and passages that never occur without each other form one link of a chain.
Chains of 1, 2, 4, ... links get hashes, each made of two of half its size. For
every place where a repeated passage starts, the lengths at which it loses occurrences are then
searched by halves. All places that share a passage ask for the same lengths, so that each count
is complete although most lengths are never looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presspanel.functions.text import text_fingerprint
from presspanel.plans.articles import dealt
from presspanel.plans.reprints import PASSAGE_WORDS, running_words
from presspanel.session import job_dir, shared_dir
from presspanel.sources.store import land

#: A passage counts as repeated if this many articles of an outlet contain it.
LEAST_ARTICLES = 10

_PLACE = ["article", "pos"]


def _hash(*parts: Column) -> Column:
    """Two 64-bit hashes of the given values together."""
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def later_copies(articles: DataFrame) -> DataFrame:
    """Keys of the articles equal in title, publication, date and text to one with a smaller (file_name, art_no)."""
    order = Window.partitionBy("title", "publication", "date", "__text").orderBy("file_name", "art_no")
    return (articles.select("file_name", "art_no", "title", "publication", "date", text_fingerprint("text").alias("__text"))
            .withColumn("__copy", F.row_number().over(order)).where("__copy > 1").select("file_name", "art_no"))


def repeated_starts(articles: DataFrame, length: int, min_n: int, tasks: int | None) -> DataFrame:
    """Where repeated passages of ``length`` words start, for one article of all that hold the same chains of them.

    ``weight`` is the number of these articles.
    """
    # A name with '=' before it, and the empty string for articles without one.
    outlet = F.coalesce(F.concat(F.lit("="), "publication"), F.lit(""))
    texts = articles.select("file_name", "art_no", outlet.alias("__outlet"),
                            running_words("text").alias("words")).where(F.size("words") >= length)
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1),
                       lambda k: F.array_join(F.slice("words", k, length), " "))
    windows = F.transform(runs, lambda run: F.struct(F.xxhash64("__outlet", run).alias("a"), F.hash("__outlet", run).alias("b")))
    each = (texts.select("file_name", "art_no", F.posexplode(windows).alias("pos", "key"))
            .select("file_name", "art_no", "pos", "key.a", "key.b"))
    # Places of equal passages meet once, copies included; only the few that repeat are looked at again without them.
    often = (dealt(each, tasks, "a", "b").withColumn("occ", F.count("*").over(Window.partitionBy("a", "b")))
             .where(F.col("occ") >= min_n)
             .select("file_name", "art_no", "pos", F.struct("a", F.col("b").cast("long").alias("b")).alias("key")))
    places = often.join(later_copies(articles), ["file_name", "art_no"], "left_anti").checkpoint()
    within = places.groupBy("key", "file_name", "art_no").agg(F.count("*").alias("occ"))
    repeated = (within.groupBy("key").agg(F.sum("occ").alias("occ"), F.count("*").alias("n"))
                .where(F.col("n") >= min_n))
    starts = (places.join(repeated, "key").groupBy("file_name", "art_no")
              .agg(F.array_sort(F.collect_list(F.struct("pos", "key", "occ", "n"))).alias("starts")))
    chains = F.transform("starts", lambda s, i: F.struct(
        s["key"], (F.get(F.col("starts"), i - 1)["pos"] == s["pos"] - 1).alias("linked")))
    return (starts.groupBy(_hash(chains).alias("chains"))
            .agg(F.count("*").alias("weight"), F.first(F.struct("file_name", "art_no", "starts")).alias("one"))
            .select("weight", "one.*").withColumn("article", F.monotonically_increasing_id()))


def chain_links(marked: DataFrame) -> DataFrame:
    """The links of all chains: passages that begin one word after the other and never occur apart are one link.

    ``pos`` numbers the links of an article, with a number left out where a chain ends. ``word``
    and ``last`` are the places where the first and the last passage of the link start.
    """
    def start(s: Column, i: Column) -> Column:
        before = F.get(F.col("starts"), i - 1)
        linked = before["pos"] == s["pos"] - 1
        pair = F.when(linked & (before["occ"] == s["occ"]), _hash(before["key"], s["key"]))
        return F.struct(s["pos"].alias("word"), s["key"].alias("key"), s["occ"].alias("occ"), s["n"].alias("n"),
                        before["pos"].alias("ended"), linked.alias("linked"), pair.alias("pair"))

    each = marked.select("article", "weight", F.element_at("starts", -1)["pos"].alias("end"),
                         F.inline(F.transform("starts", start)))
    together = each.where(F.col("pair").isNotNull()).groupBy("pair").agg(F.sum("weight").alias("both"))
    first = each.join(together, "pair", "left").where("both is null or both < occ")
    order = Window.partitionBy("article").orderBy("word")
    return first.select("article", F.sum(F.when(F.col("linked"), 1).otherwise(2)).over(order).alias("pos"), "weight", "word",
                        F.coalesce(F.lead("ended").over(order), "end").alias("last"), "key", "occ", "n")


def _chain_hashes(links: DataFrame, levels: int) -> DataFrame:
    """For each link, the hashes ``h0``, ``h1``, ... of the 1, 2, 4, ... links from there."""
    hashes = links.select(*_PLACE, F.col("key").alias("h0"))
    order = Window.partitionBy("article").orderBy("pos")
    for k in range(1, levels):
        half, last = 1 << (k - 1), f"h{k - 1}"
        rest = F.lead(last, half).over(order)
        whole = (F.lead("pos", half).over(order) == F.col("pos") + half) & F.col(last).isNotNull() & rest.isNotNull()
        hashes = hashes.withColumn(f"h{k}", F.when(whole, _hash(F.col(last), rest)))
    return hashes


def _halved(spans: DataFrame, hashes: DataFrame, level: int, min_n: int) -> DataFrame:
    """Look at the middle of each span of lengths and keep the halves at whose ends occurrences differ."""
    half = 1 << level
    ahead = hashes.select("article", F.col("pos").alias("__at"), F.col(f"h{level}").alias("__next"))
    asked = (spans.withColumn("__at", F.col("pos") + F.col("size")).join(ahead, ["article", "__at"], "left")
             .withColumn("__key", F.when(F.col("__next").isNotNull(), _hash(F.col("key"), F.col("__next")))))
    within = asked.where(F.col("__key").isNotNull()).groupBy("__key", "article", "weight").agg(
        (F.count("*") * F.col("weight")).alias("occ"))
    counts = (within.groupBy("__key").agg(F.sum("occ").alias("__occ"), F.sum("weight").alias("__n"))
              .where(F.col("__n") >= min_n))
    none = F.lit(0).cast("long")
    middle = asked.join(counts, "__key", "left").withColumns(
        {"__occ": F.coalesce("__occ", none), "__n": F.coalesce("__n", none)})
    lower = F.struct("size", "key", "occ", "n", F.col("__occ").alias("occ_above"), F.col("__n").alias("n_above"))
    upper = F.struct((F.col("size") + half).alias("size"), F.col("__key").alias("key"), F.col("__occ").alias("occ"),
                     F.col("__n").alias("n"), "occ_above", "n_above")
    return middle.select(*_PLACE, "weight", F.inline(F.array(lower, upper))).where("occ != occ_above")


def repeated_passages(articles: DataFrame, length: int = PASSAGE_WORDS, min_n: int = LEAST_ARTICLES,
                      tasks: int | None = None) -> DataFrame:
    """Runs of ``length`` or more words that ``min_n`` or more articles of a publication contain.

    A passage is left out if one that is a word longer and includes it is in as many
    articles. Words are lower-cased; punctuation and paragraph breaks do not matter. Of
    copies of an article only one counts, and an article counts once for each passage.
    Articles without a publication count as one publication (null). ``tasks`` sets how many tasks compare the
    passages; without it Spark deals them out as its settings say.
    """
    shared_dir(articles.sparkSession)
    marked = repeated_starts(articles, length, min_n, tasks).checkpoint()
    links = chain_links(marked).checkpoint()
    most = links.groupBy("article").count().agg(F.max("count")).first()[0] or 1
    levels = (most - 1).bit_length()
    hashes = _chain_hashes(links, max(levels, 1)).checkpoint()
    none = F.lit(0).cast("long")
    # Each span runs from a number of links with known counts to a greater one; no passage reaches the end of the first.
    spans = links.select(
        *_PLACE, "weight", F.lit(1).alias("size"), "key", "occ", "n", none.alias("occ_above"), none.alias("n_above"))
    for level in reversed(range(levels)):
        spans = _halved(spans, hashes, level, min_n).checkpoint()
    before = hashes.select("article", (F.col("pos") + 1).alias("pos"), F.col("h0").alias("before"))
    longer = spans.join(before, _PLACE, "left").groupBy("key", "before", "article", "weight").agg(
        F.max("n").alias("n"), F.max("n_above").alias("n_above"), F.min(F.struct("pos", "size")).alias("place"))
    longer = longer.groupBy("key", "before").agg(
        F.max("n").alias("n"), F.max("n_above").alias("n_above"), F.min(F.struct("article", "place")).alias("first"),
        F.sum(F.when(F.col("before").isNotNull(), F.col("weight")).otherwise(0)).alias("n_before"))
    found = (longer.groupBy("key").agg(F.max("n").alias("n_articles"), F.max("n_above").alias("n_above"),
                                       F.max("n_before").alias("n_before"), F.min("first").alias("first"))
             .where("n_above < n_articles and n_before < n_articles")
             .select("first.article", "first.place.pos", (F.col("first.place.pos") + F.col("first.place.size") - 1).alias("to"),
                     "n_articles"))
    to = links.select("article", F.col("pos").alias("to"), "last")
    found = (found.join(links.select(*_PLACE, "word"), _PLACE).join(to, ["article", "to"])
             .join(marked.select("article", "file_name", "art_no"), "article").groupBy("file_name", "art_no")
             .agg(F.collect_list(F.struct("word", (F.col("last") - F.col("word") + length).alias("size"), "n_articles"))
                  .alias("found")))
    # Stored, so that Spark knows how few they are and leaves the texts where they lie.
    found = land(found, job_dir(articles.sparkSession, "repeated_passages"))
    text = F.array_join(F.slice("words", F.col("word") + 1, F.col("size")), " ")
    return (articles.select("file_name", "art_no", "publication", "text").join(found, ["file_name", "art_no"])
            .select("publication", running_words("text").alias("words"), F.inline("found"))
            .select("publication", text.alias("passage"), F.col("size").cast("long").alias("n_words"), "n_articles"))
