"""Article jobs: each takes a SparkSession and the folder of landed tables.

They read ``export_paragraphs`` (one row per paragraph of an archive export
file) and build on :mod:`presspanel.plans.articles`.
"""

from __future__ import annotations

import hashlib
import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presspanel.operators.ordinal import global_ordinal
from presspanel.operators.scan import BLOCK_BITS
from presspanel.plans import articles as A
from presspanel.plans import classifier as K
from presspanel.plans import effects as E
from presspanel.plans import panel as P
from presspanel.plans import passages as S
from presspanel.plans import political as L
from presspanel.plans import positions as O
from presspanel.plans import reports as R
from presspanel.plans import reprints as N
from presspanel.plans import text as X
from presspanel.session import job_dir, shared_dir
from presspanel.sources import review as RV
from presspanel.sources import store
from presspanel.sources.tables import (EXPORT_PARAGRAPHS, OUTLET_CODES, OUTLET_IDEOLOGY, SECTION_REVIEW,
                                       SENTIMENT_LEXICON, WAVES, is_folder, read_table, sorting_tasks, table_files,
                                       table_path, table_version, wave_table)


class ArticleInputs:
    """The paragraph source of one run and the plans derived from it.

    ``bits`` sets how many paragraph numbers (``2 ** bits``) a counting block spans, and
    ``tasks`` how many tasks sort the paragraphs (from the table's size if ``root`` is given).
    """

    def __init__(self, spark: SparkSession, root: str | None = None, raw: DataFrame | None = None,
                 bits: int = BLOCK_BITS, tasks: int | None = None):
        self.spark = spark
        self.raw = raw if raw is not None else read_table(spark, root, EXPORT_PARAGRAPHS)
        if raw is None:
            tasks = tasks or sorting_tasks(spark, table_path(root, EXPORT_PARAGRAPHS))
        self.segments = A.segment_paragraphs(self.raw, bits, tasks)
        self.lines = A.article_lines(self.segments, tasks)

    def file_order(self) -> DataFrame:
        files = A.export_rows(self.raw).select("file_name").distinct()
        return global_ordinal(files, ["file_name"], "file_ord")

    def metadata(self) -> DataFrame:
        return A.article_metadata(self.lines)

    def articles(self, keep_raw: bool = False) -> DataFrame:
        return A.parse_articles(self.lines, keep_raw)


def export_file_index(spark: SparkSession, root: str) -> DataFrame:
    """The export files a run reads (names ending in DOCX), their rank by name and paragraph count."""
    inp = ArticleInputs(spark, root)
    return A.export_file_index(inp.raw, inp.file_order())


def clean_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned paragraph table of the DOCX exports and return the stored rows."""
    tasks = sorting_tasks(spark, table_path(root, EXPORT_PARAGRAPHS))
    return store.land(A.clean_paragraphs(read_table(spark, root, EXPORT_PARAGRAPHS), tasks=tasks),
                      job_dir(spark, "paragraphs"))


def article_lines(spark: SparkSession, root: str) -> DataFrame:
    """Article lines of the exports: article number, line number and block tag (title, meta, body)."""
    return ArticleInputs(spark, root).lines.select(*A.LINE_COLUMNS)


def article_ids(spark: SparkSession, root: str) -> DataFrame:
    """One running article id across all read files, counting segments in file-name order."""
    inp = ArticleInputs(spark, root)
    return A.article_segments(inp.segments, inp.file_order())


def _accepted(landed: DataFrame, columns: list[str]) -> DataFrame:
    return landed.filter(F.col("status") == A.ACCEPTED).select(*columns)


HEADER_COLUMNS = ["file_name", "art_no", "title", "publication", "date_line", "date"]


def article_header(spark: SparkSession, root: str) -> DataFrame:
    """Headers of articles with three title lines; the others are written to a quarantine.

    One write, partitioned by ``status``: ``status=quarantined`` below the
    job folder holds the malformed headers with their line count.
    """
    headers = A.headers_for_landing(ArticleInputs(spark, root).lines)
    landed = store.land(headers, job_dir(spark, "article_header"), partition_by=["status"])
    return _accepted(landed, HEADER_COLUMNS)


def header_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Articles with a body whose header does not have three lines, for fixing by hand."""
    return A.header_rejects(ArticleInputs(spark, root).lines)


def article_metadata(spark: SparkSession, root: str) -> DataFrame:
    """One row per article and cleaned metadata key; repeated keys join their values with '; '."""
    return ArticleInputs(spark, root).metadata()


def article_body(spark: SparkSession, root: str) -> DataFrame:
    """Each article's body paragraphs joined in order with newlines, without PDF markers."""
    return A.article_body(ArticleInputs(spark, root).lines)


def split_section(spark: SparkSession, root: str) -> DataFrame:
    """Section, subsection, page prefix, page and issue parsed from each article's section field."""
    return A.split_section(ArticleInputs(spark, root).metadata())


#: Part of the stored article table's place; raise it when parsing gives other articles than before.
ARTICLE_FORMAT = 2


def _article_folder(spark: SparkSession, root: str) -> str:
    """Where the article table of the current content of the paragraph table is stored."""
    version = (ARTICLE_FORMAT, *table_version(spark, table_path(root, EXPORT_PARAGRAPHS)))
    return os.path.join(shared_dir(spark), "presspanel", "articles", hashlib.sha256(repr(version).encode()).hexdigest()[:16])


def parse_articles(spark: SparkSession, root: str) -> DataFrame:
    """Parse the DOCX exports, write the article table and return the stored articles.

    One write, partitioned by ``status``: ``status=accepted`` is the article
    table and ``status=quarantined`` holds articles whose header does not
    have three lines, with ``n_header_lines``, for fixing by hand.
    """
    rows = A.articles_for_landing(ArticleInputs(spark, root).lines)
    landed = store.land(rows, _article_folder(spark, root), partition_by=["status"])
    return _accepted(landed, A.ARTICLE_COLUMNS)


def stored_articles(spark: SparkSession, root: str) -> DataFrame:
    """The article table as an earlier job stored it; parsed anew if the paragraph table has changed since."""
    folder = store.latest_snapshot(spark, _article_folder(spark, root))
    if folder is None:
        return parse_articles(spark, root)
    accepted = os.path.join(folder, f"status={A.ACCEPTED}")
    if not store.exists(spark, accepted):
        return parse_articles(spark, root)
    return spark.read.parquet(accepted).select(*A.ARTICLE_COLUMNS)


def metadata_key_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Which metadata keys occur, in how many articles, and how often without a value."""
    meta = ArticleInputs(spark, root).metadata()
    return meta.groupBy("key").agg(F.count("*").alias("n_articles"),
                                   F.count_if(F.col("value").isNull()).alias("n_null"))


def duplicate_articles(spark: SparkSession, root: str) -> DataFrame:
    """Groups of articles repeated across overlapping exports, named by their first copy."""
    return R.duplicate_articles(stored_articles(spark, root))


def section_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Write the ordered section inventory as a review table and return it in that order."""
    inventory = R.section_inventory(stored_articles(spark, root))
    return R.order_inventory(store.land(inventory, job_dir(spark, "section_inventory")))


def export_section_review(spark: SparkSession, root: str) -> DataFrame:
    """Write the inventory as a review file for hand coding and return the rows read back."""
    inventory = R.section_inventory(stored_articles(spark, root))
    path = RV.write_review_table(inventory, job_dir(spark, "section_review"))
    return RV.read_review_table(spark, path)


def load_section_review(spark: SparkSession, root: str) -> DataFrame:
    """Check the coded review and return its valid rows; invalid rows go to a reject output.

    One write partitioned by ``status``: ``status=rejected`` below the job
    folder holds rows with ``pol`` outside 0, 1 and null or a negative count.
    """
    tagged = RV.tag_review(read_table(spark, root, SECTION_REVIEW))
    landed = store.land(tagged, job_dir(spark, "section_review_checked"), partition_by=["status"])
    return landed.filter(F.col("status") == "accepted").drop("status")


def political_totals(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed articles per hand-coded class (political, not political, uncoded)."""
    return R.political_totals(read_table(spark, root, SECTION_REVIEW))


def political_share(spark: SparkSession, root: str) -> DataFrame:
    """Each hand-coded class's share of all reviewed articles."""
    return R.political_share(read_table(spark, root, SECTION_REVIEW))


def political_share_by_outlet(spark: SparkSession, root: str) -> DataFrame:
    """Within each publication, each hand-coded class's share, rounded to two places."""
    return R.political_share_by_outlet(read_table(spark, root, SECTION_REVIEW))


def boilerplate_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """How often each text is an article's first or last paragraph, per publication."""
    return R.boilerplate_paragraphs(stored_articles(spark, root))


def search_articles(spark: SparkSession, root: str, pattern: str = R.DEFAULT_SEARCH_PATTERN) -> DataFrame:
    """Articles whose body text contains a match of ``pattern``."""
    return R.search_articles(stored_articles(spark, root), pattern)


def articles_by_outlet_month(spark: SparkSession, root: str) -> DataFrame:
    """Articles per publication and calendar month, with distinct (title, text) pairs."""
    return R.articles_by_outlet_month(stored_articles(spark, root))


def unparsed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Article dates and load dates present in the export that could not be read."""
    return R.unparsed_dates(ArticleInputs(spark, root).articles(keep_raw=True))


def section_layout_audit(spark: SparkSession, root: str) -> DataFrame:
    """Articles per count of ';' in the section field and whether a layout exists for it."""
    return R.section_layout_audit(ArticleInputs(spark, root).articles(keep_raw=True))


def political_articles(spark: SparkSession, root: str) -> DataFrame:
    """Articles from sections the coders marked political."""
    return R.political_articles(stored_articles(spark, root),
                                read_table(spark, root, SECTION_REVIEW))


def article_store(spark: SparkSession, root: str) -> DataFrame:
    """Save the article table as a new snapshot and read the latest snapshot back."""
    path = job_dir(spark, "articles")
    store.write_snapshot(stored_articles(spark, root), path)
    return store.read_latest(spark, path)


def _texts(spark: SparkSession, root: str) -> DataFrame:
    return X.prepare_text(stored_articles(spark, root), read_table(spark, root, OUTLET_CODES))


def prepare_text(spark: SparkSession, root: str) -> DataFrame:
    """The text-analysis frame: outlet code, section key, body text and date per article."""
    return _texts(spark, root)


def article_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Sentences of each article body, numbered per article, case and punctuation kept."""
    return X.article_sentences(_texts(spark, root))


def sentence_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """How often each exact sentence occurs across all articles."""
    return X.sentence_frequencies(X.article_sentences(_texts(spark, root)))


def url_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Sentences that contain a web address."""
    return X.url_sentences(X.article_sentences(_texts(spark, root)))


def strip_body_urls(spark: SparkSession, root: str) -> DataFrame:
    """Body texts with web addresses removed where ')', ']' or white space follows them."""
    return X.strip_body_urls(_texts(spark, root))


def build_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The document collection for text mining: one document per article, keyed by article."""
    return X.build_corpus(_texts(spark, root))


def article_terms(spark: SparkSession, root: str) -> DataFrame:
    """Count and tf-idf weight of every word of every article."""
    return X.article_terms(X.build_corpus(_texts(spark, root)))


def political_corpus(spark: SparkSession, root: str, min_n: int = L.LEAST_BOILERPLATE) -> DataFrame:
    """Write the cleaned texts of political articles for later text jobs and return them.

    Edge paragraphs that an outlet prints ``min_n`` times or more are left out.
    """
    corpus = L.political_corpus(stored_articles(spark, root), read_table(spark, root, SECTION_REVIEW),
                                read_table(spark, root, OUTLET_CODES), min_n)
    return store.land(corpus, job_dir(spark, "political_corpus"))


def _scored_corpus(spark: SparkSession, root: str) -> DataFrame:
    return L.article_sentiment(political_corpus(spark, root), read_table(spark, root, SENTIMENT_LEXICON))


def outlet_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean sentiment of each outlet's political articles beside the outlet's political position."""
    return L.outlet_sentiment(_scored_corpus(spark, root), read_table(spark, root, OUTLET_IDEOLOGY))


def coverage_by_wave(spark: SparkSession, root: str) -> DataFrame:
    """Amount and tone of each outlet's political coverage between two panel waves."""
    waves = {w: read_table(spark, root, wave_table(w)) for w in WAVES}
    return L.coverage_by_wave(_scored_corpus(spark, root), P.field_start_per_wave(waves))


def interview_coverage(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Amount and tone of political coverage in the days before each panel interview."""
    tones = L.article_tone(political_corpus(spark, root), read_table(spark, root, SENTIMENT_LEXICON))
    return L.interview_coverage(tones, {w: read_table(spark, root, wave_table(w)) for w in WAVES}, days)


def coverage_effect(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Whether the tone of political coverage before an interview moves candidate ratings."""
    waves = {w: read_table(spark, root, wave_table(w)) for w in WAVES}
    return E.coverage_effect(waves, interview_coverage(spark, root, days))


def outlet_positions(spark: SparkSession, root: str) -> DataFrame:
    """Political position of every outlet, estimated from the words of its political articles."""
    return O.outlet_positions(political_corpus(spark, root), read_table(spark, root, OUTLET_IDEOLOGY))


def repeated_passages(spark: SparkSession, root: str, length: int = S.PASSAGE_WORDS,
                      min_n: int = S.LEAST_ARTICLES) -> DataFrame:
    """Passages of any length that an outlet prints in many of its articles."""
    tasks = sorting_tasks(spark, table_path(root, EXPORT_PARAGRAPHS))
    return S.repeated_passages(stored_articles(spark, root), length, min_n, tasks)


def reprinted_text(spark: SparkSession, root: str, length: int = N.PASSAGE_WORDS) -> DataFrame:
    """How much of each article other outlets print too, and which outlets."""
    tasks = sorting_tasks(spark, table_path(root, EXPORT_PARAGRAPHS))
    return N.reprinted_text(stored_articles(spark, root), length, tasks)


def predict_political(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each article is political, learned from the coded sections.

    Two tests are logged and written as the table ``tests`` below the job folder: the share
    of held-out articles classified rightly, and that of whole sections that a second model
    never saw.
    """
    coded = K.coded_articles(stored_articles(spark, root), read_table(spark, root, SECTION_REVIEW))
    base = job_dir(spark, "political_model")
    articles = store.land(K.with_features(coded), f"{base}/features")
    known = articles.where(F.col("coded").isNotNull())
    scored = store.land(K.with_probability(articles, K.fit_political(known.where(~F.col("held_out")))).drop("tokens"),
                        f"{base}/scores")
    unseen = K.with_probability(known.where("new_section"), K.fit_political(known.where(~F.col("new_section"))))
    tests = store.land(K.hit_rate(scored.where("held_out"), "held-out articles")
                       .unionByName(K.hit_rate(unseen, "unseen sections")), f"{base}/tests")
    for row in tests.collect():
        logging.getLogger(__name__).info("%s: %s of %s classified rightly", row.test, row.n_right, row.n)
    return scored.select("file_name", "art_no", "coded", "held_out", "p_political")


def _ingest_generation(spark: SparkSession, base: str, files: dict[str, str]) -> str:
    """Name of the state that the given files continue: the latest one, unless a file that it knows has changed.

    The files are noted before they are read, so that a run that was cut short is continued.
    """
    noted = os.path.join(base, "files")
    known = store.read_latest(spark, noted).collect() if store.latest_snapshot(spark, noted) else []
    same = known and all(files.get(row.file) == row.version for row in known)
    generation = known[0].generation if same else uuid.uuid4().hex
    rows = [(generation, file, version) for file, version in files.items()]
    if rows and {row.file for row in known if same} != set(files):
        store.write_snapshot(spark.createDataFrame(rows, "generation string, file string, version string"), noted)
    return generation


def incremental_article_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the export paragraphs into an upserted article table and return the table.

    The paragraph table, one file or a folder of part files, is read as a file
    stream, with all files that are new since the last run in one batch; then the
    current article table is read back from storage. The state is kept in a folder that follows from the
    table's path, so the next run goes on where this one stopped. If a file that an
    earlier run read has been rewritten or removed since, all files are read anew.
    """
    from presspanel.streaming.ingest import paragraph_stream, start_ingest

    schema, path = read_table(spark, root, EXPORT_PARAGRAPHS).schema, table_path(root, EXPORT_PARAGRAPHS)
    if is_folder(spark, path):
        stream = paragraph_stream(spark, path, schema, files_per_batch=None)
    else:
        stream = paragraph_stream(spark, root, schema, file_pattern=os.path.basename(path))
    base = os.path.join(shared_dir(spark), "presspanel", "ingest", hashlib.sha256(path.encode()).hexdigest()[:16])
    state = os.path.join(base, _ingest_generation(spark, base, table_files(spark, path)))
    query, job = start_ingest(spark, stream, state)
    query.awaitTermination()
    return job.current_articles()
