"""The survey codebook as two tables, and its audits and repairs.

``variables(wave, name, stem, col_ord, dtype, is_labelled, var_label, format)``
and ``value_labels(wave, name, code, label)`` hold what the wave files keep in
column attributes, so every audit is an ordinary join or aggregate. A
variable's label set is the array of its ``(code, label)`` structs sorted by
code; an unlabelled variable has the empty set, so sets can be compared and
grouped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presspanel.functions.names import name_person, name_stem, name_wave

LABEL_SET_TYPE = "array<struct<code:int,label:string>>"

#: Labels attached to unlabelled wave-17 variables, as (target, donor) pairs.
ATTACH_RULES = [
    ("kp17_4045a", "kp16_4045a"),
    ("kp17_4045b", "kp16_4045a"),
    ("kp17_4045c", "kp16_4045a"),
    ("kp17_smartphone", "kp16_smartphone"),
    ("kp17_tablet", "kp16_tablet"),
]
#: Display format given to the attached variables.
ATTACHED_FORMAT = "%31.0g"
#: Variables whose names contain this text take the labels of REPLACE_DONOR.
REPLACE_TARGETS = "kp17_650"
REPLACE_DONOR = "kp16_650a"


def file_wave(source_file: str = "source_file"):
    """Wave number from the two leading digits of a wave file name."""
    return F.substring(F.col(source_file), 1, 2).try_cast("int")


def codebook_variables(variables: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per wave and variable with stem, type class and whether it is labelled."""
    v = variables.distinct()
    sets = labels.select("source_file", "label_set").distinct().withColumn("__has", F.lit(True))
    joined = v.join(sets, ["source_file", "label_set"], "left")
    return joined.select(
        file_wave().alias("wave"), "name", name_stem("name").alias("stem"), "col_ord",
        F.when(F.col("storage_type").startswith("str"), "string").otherwise("numeric").alias("dtype"),
        (F.col("label_set").isNotNull() & F.coalesce(F.col("__has"), F.lit(False))).alias("is_labelled"),
        "var_label", F.col("display_format").alias("format"),
    )


def codebook_value_labels(variables: DataFrame, labels: DataFrame) -> DataFrame:
    """Each variable's value labels: the rows of its own file and label set."""
    v = variables.select("source_file", "name", "label_set").distinct()
    joined = v.join(labels.distinct(), ["source_file", "label_set"])
    return joined.select(file_wave().alias("wave"), "name", "code", "label").distinct()


def label_sets(cb_vars: DataFrame, cb_labels: DataFrame) -> DataFrame:
    """``(wave, name, labels)`` for every variable; unlabelled variables get the empty set."""
    sets = (cb_labels.groupBy("wave", "name")
            .agg(F.array_sort(F.collect_list(F.struct("code", "label"))).alias("labels")))
    return (cb_vars.select("wave", "name").join(sets, ["wave", "name"], "left")
            .withColumn("labels", F.coalesce(F.col("labels"), F.array().cast(LABEL_SET_TYPE))))


def type_conflicts(cb_vars: DataFrame) -> DataFrame:
    """Stems whose variables have more than one (dtype, is_labelled) class across waves."""
    return (cb_vars.filter(F.col("stem").isNotNull()).groupBy("stem")
            .agg(F.count_distinct(F.struct("dtype", "is_labelled")).cast("int").alias("n_classes"),
                 F.array_sort(F.collect_set("wave")).alias("waves"))
            .filter(F.col("n_classes") > 1))


def distinct_label_sets(cb_vars: DataFrame, cb_labels: DataFrame, contains: str = "4045",
                        exclude_waves: Sequence[int] = (17,)) -> DataFrame:
    """Distinct label sets of variables whose name contains ``contains``, outside some waves."""
    chosen = cb_vars.filter(F.col("name").contains(contains) & ~F.col("wave").isin(*exclude_waves))
    sets = label_sets(chosen, cb_labels)
    return sets.groupBy("labels").agg(F.count("*").alias("n_variables"))


def _rules(spark: SparkSession, cb_vars: DataFrame) -> DataFrame:
    """All repair rules as (target, donor, attach): attach rules and label replacements."""
    attach = spark.createDataFrame(ATTACH_RULES, "target string, donor string").withColumn(
        "attach", F.lit(True))
    replace = (cb_vars.filter(F.col("name").contains(REPLACE_TARGETS))
               .select(F.col("name").alias("target"), F.lit(REPLACE_DONOR).alias("donor"),
                       F.lit(False).alias("attach")))
    return attach.unionByName(replace)


def _donor_sets(cb_vars: DataFrame, cb_labels: DataFrame, rules: DataFrame) -> DataFrame:
    sets = label_sets(cb_vars, cb_labels).select(F.col("name").alias("donor"), "labels")
    targets = cb_vars.select(F.col("name").alias("target"), F.col("wave").alias("target_wave"),
                             "var_label", "format")
    return rules.join(targets, "target").join(sets, "donor")


def attach_labels(spark: SparkSession, cb_vars: DataFrame, cb_labels: DataFrame) -> DataFrame:
    """Targets of the attach rules with their donor's label set and the new format."""
    rules = _rules(spark, cb_vars).filter(F.col("attach"))
    done = _donor_sets(cb_vars, cb_labels, rules)
    return done.select(F.col("target").alias("name"), "var_label",
                       F.lit(ATTACHED_FORMAT).alias("format"), "labels")


def replace_labels(spark: SparkSession, cb_vars: DataFrame, cb_labels: DataFrame) -> DataFrame:
    """Wave-17 scalometer variables with the label set of the wave-16 donor."""
    rules = _rules(spark, cb_vars).filter(~F.col("attach"))
    done = _donor_sets(cb_vars, cb_labels, rules)
    return done.select(F.col("target").alias("name"), "labels")


def repaired_codebook(spark: SparkSession, cb_vars: DataFrame,
                      cb_labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Value labels and variables after both repairs.

    Targets lose their own labels and take their donor's rows; attached
    variables get the new format and count as labelled. Applying the repair
    to its own output changes nothing.
    """
    rules = _rules(spark, cb_vars)
    done = _donor_sets(cb_vars, cb_labels, rules)
    targets = done.select(F.col("target_wave").alias("wave"), F.col("target").alias("name"))
    kept = cb_labels.join(targets, ["wave", "name"], "left_anti")
    donated = done.select(F.col("target_wave").alias("wave"), F.col("target").alias("name"),
                          F.explode("labels").alias("l")).select("wave", "name", "l.code", "l.label")
    labels = kept.unionByName(donated)
    attached = done.filter(F.col("attach")).select(F.col("target").alias("name"), F.lit(True).alias("__att"))
    changed = done.select(F.col("target").alias("name"),
                          (F.size("labels") > 0).alias("__labelled"))
    variables = (cb_vars.join(attached, "name", "left").join(changed, "name", "left")
                 .withColumn("format", F.when(F.col("__att"), F.lit(ATTACHED_FORMAT)).otherwise(F.col("format")))
                 .withColumn("is_labelled", F.coalesce(F.col("__labelled"), F.col("is_labelled")))
                 .select(*cb_vars.columns))
    return labels, variables


def _stem_labels(labels: DataFrame, cb_vars: DataFrame) -> DataFrame:
    stems = cb_vars.filter(F.col("stem").isNotNull()).select("wave", "name", "stem")
    return labels.join(stems, ["wave", "name"])


def label_conflicts(labels: DataFrame, cb_vars: DataFrame) -> DataFrame:
    """Pairs (v1, v2) of same-stem variables labelling a shared code differently.

    v1 is the variable of the stem in the lowest wave labelling the code.
    """
    rows = _stem_labels(labels, cb_vars)
    first = (rows.groupBy("stem", "code")
             .agg(F.min(F.struct("wave", "name", "label")).alias("f")))
    paired = rows.join(first, ["stem", "code"])
    conflict = paired.filter((F.col("f.name") != F.col("name")) & (F.col("f.label") != F.col("label")))
    return (conflict.groupBy(F.col("f.name").alias("v1"), F.col("name").alias("v2"))
            .agg(F.array_sort(F.collect_list("code")).alias("codes")))


def align_labels(conflicts: DataFrame, labels: DataFrame) -> DataFrame:
    """For each conflicting pair, every code either variable labels, with both labels."""
    pairs = conflicts.select("v1", "v2")
    side1 = pairs.join(labels.select(F.col("name").alias("v1"), "code", F.col("label").alias("label1")), "v1")
    side2 = pairs.join(labels.select(F.col("name").alias("v2"), "code", F.col("label").alias("label2")), "v2")
    return side1.join(side2, ["v1", "v2", "code"], "full").select("v1", "v2", "code", "label1", "label2")


def label_diff(conflicts: DataFrame, labels: DataFrame) -> DataFrame:
    """Valid codes (0 or more) both variables of a pair label, with differing labels."""
    aligned = align_labels(conflicts, labels)
    return aligned.filter((F.col("code") >= 0) & (F.col("label1") != F.col("label2")))


def mismatched_stems(conflicts: DataFrame) -> DataFrame:
    """Distinct stems of the variables involved in a label conflict."""
    names = conflicts.select(F.explode(F.array("v1", "v2")).alias("name"))
    return names.select(F.regexp_replace("name", r"^kp[0-9]+_", "").alias("stem")).distinct()


def name_substrings(cb_vars: DataFrame) -> DataFrame:
    """``(name, part)`` for every substring of every variable name.

    Turns "name contains stem" into an equi-join on ``part``; names are short,
    so the expansion is small and fixed by the codebook, not by the data rows.
    """
    parts = F.expr("flatten(transform(sequence(1, length(name)), i -> "
                   "transform(sequence(i, length(name)), j -> substring(name, i, j - i + 1))))")
    return cb_vars.select("name", F.explode(F.array_distinct(parts)).alias("part"))


def question_texts(stems: DataFrame, cb_vars: DataFrame) -> DataFrame:
    """Per stem, the distinct question texts of variables whose name contains the stem."""
    subs = name_substrings(cb_vars.select("name").distinct())
    matched = stems.join(subs, stems["stem"] == subs["part"]).select("stem", "name")
    texts = matched.join(cb_vars.select("name", "var_label"), "name")
    return texts.groupBy("stem").agg(
        F.array_sort(F.collect_set("var_label")).alias("texts"),
        F.count("*").alias("n_variables"))


def numbered_schemes(labels: DataFrame, cb_vars: DataFrame, contains: str = "650") -> DataFrame:
    """Variables containing ``contains`` with their label scheme and its number.

    Schemes are numbered from 1 in the order of the smallest variable name
    using each; the codebook has one row per variable, so these windows run
    over a small fixed-size table.
    """
    chosen = cb_vars.filter(F.col("name").contains(contains))
    sets = label_sets(chosen, labels)
    first = sets.groupBy("labels").agg(F.min("name").alias("__first"))
    ranked = first.withColumn("scheme", F.dense_rank().over(Window.orderBy("__first")).cast("int"))
    return sets.join(ranked.select("labels", "scheme"), "labels")


def label_variation(labels: DataFrame, cb_vars: DataFrame, contains: str = "650") -> DataFrame:
    """Variables per wave (from the name) and label scheme."""
    schemes = numbered_schemes(labels, cb_vars, contains)
    return (schemes.groupBy(name_wave("name").alias("wave"), "scheme")
            .agg(F.count("*").alias("n")))


def list_label_schemes(labels: DataFrame, cb_vars: DataFrame, contains: str = "650") -> DataFrame:
    """Each distinct scheme code by code, valid codes (0 or more) only."""
    schemes = numbered_schemes(labels, cb_vars, contains).select("scheme", "labels").distinct()
    rows = schemes.select("scheme", F.inline("labels"))
    return rows.filter(F.col("code") >= 0).select("scheme", "code", "label")


def long_panel_labels(labels: DataFrame, cb_vars: DataFrame) -> DataFrame:
    """Labels of each long-panel column ``v<stem>``: per code, the lowest wave's label."""
    rows = _stem_labels(labels, cb_vars)
    return (rows.groupBy("stem", "code").agg(F.min(F.struct("wave", "label")).alias("f"))
            .select(F.concat(F.lit("v"), F.col("stem")).alias("column"), "code",
                    F.col("f.label").alias("label")))


def variable_name_parts(variables: DataFrame) -> DataFrame:
    """Wave, stem and person suffix of each distinct variable name."""
    names = variables.select("name").distinct()
    return names.select("name", name_wave("name").alias("wave"), name_stem("name").alias("stem"),
                        name_person("name").alias("person"))

