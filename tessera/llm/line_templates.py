"""Remove boilerplate lines: lines of templates that recur across documents.

A fixed-depth parse tree sorts lines by their number of tokens and then by
their first ``DEPTH`` tokens, with every token that holds a digit standing for
any value. Two kinds of templates are found within a leaf:

* A line that is the same in all tokens is a template of its own, if it has no
  fewer words than variable fields. Rows of figures are data.
* Lines that differ in some words are grouped by a further word they share. In a
  group, a word that at least half of the lines have at its position is constant.
  A line belongs to the template when ``SIMILARITY`` of its tokens are constants,
  and as many of those that did not choose its group.

Every line joins the group of its most common word in each order of magnitude
(by twos) of the words' counts in the leaf. So one of its groups is about as
large as its template, however many unrelated lines the leaf holds.

A template found in ``MIN_DOCUMENTS`` documents or more is boilerplate. Its lines
are dropped everywhere except in the document with the smallest id that has one.

Everything is DataFrame expressions. Only leaves that enough documents share
are looked at token by token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.stages import Stages, read_input

DEPTH = 3
SIMILARITY = 0.6
MIN_DOCUMENTS = 10
WORD = r"\p{L}"  # in a token that is no figure, mark or masked field


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank, with its place, variable fields masked, and leaf."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.withColumn("line", F.trim("line")).filter("line <> ''")
    masked = F.when(F.col("line").rlike("[0-9]"), F.regexp_replace("line", "[^ ]*[0-9][^ ]*", "<*>"))
    lines = lines.withColumn("line", F.coalesce(masked, "line"))
    tokens = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    return lines.withColumn("leaf", F.xxhash64(tokens, F.substring_index("line", " ", DEPTH)))


def _repeated_forms(forms: DataFrame) -> DataFrame:
    """Masked lines that are templates of their own: ``template`` and ``form``."""
    tokens = F.split("line", " ")
    words = F.size(F.filter(tokens, lambda t: t.rlike(WORD)))
    fields = F.size(F.filter(tokens, lambda t: t == "<*>"))
    return forms.filter(words >= fields).select(F.col("form").alias("template"), "form")


def _similar_forms(forms: DataFrame, min_documents: int) -> DataFrame:
    """Masked lines that fit the template of a group: ``template`` and ``form``."""
    words = (forms.select("leaf", "form", "n", F.posexplode(F.split("line", " ")).alias("position", "token"))
             .filter((F.col("position") >= DEPTH) & F.col("token").rlike(WORD)))
    common = (words.groupBy("leaf", "position", "token").agg(F.sum("n").alias("total"))
              .filter(F.col("total") >= min_documents))
    groups = (words.join(common, ["leaf", "position", "token"])
              .groupBy("leaf", "form", F.floor(F.log2("total")).alias("magnitude"))
              .agg(F.max(F.struct("total", "position", "token")).alias("key"))
              .select("form", F.col("key.position").alias("key"),
                      F.xxhash64("leaf", "key.position", "key.token").alias("template")))
    grouped = forms.select("form", "line", "n").join(groups, "form")
    counts = (grouped.select("template", "n", F.posexplode(F.split("line", " ")).alias("position", "token"))
              .groupBy("template", "position", "token").agg(F.sum("n").alias("n")))
    constant = (counts.groupBy("template", "position")
                .agg(F.max_by("token", "n").alias("token"), F.max("n").alias("top"), F.sum("n").alias("all"))
                .filter((2 * F.col("top") >= F.col("all")) & F.col("token").rlike(WORD)).groupBy("template")
                .agg(F.map_from_entries(F.collect_list(F.struct("position", "token"))).alias("constants")))
    tokens = F.split("line", " ")
    fits = F.filter(F.sequence(F.lit(0), F.size(tokens) - 1),
                    lambda i: F.coalesce(F.col("constants")[i] == F.get(tokens, i), F.lit(False)))
    free = F.filter("fits", lambda i: (i >= DEPTH) & (i != F.col("key")))
    return (grouped.join(constant, "template").withColumn("fits", fits)
            .filter((F.size("fits") >= SIMILARITY * F.size(tokens))
                    & (F.size(free) >= SIMILARITY * (F.size(tokens) - DEPTH - 1)))
            .select("template", "form"))


def boilerplate_lines(docs: DataFrame, stages: Stages, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The places of all lines to drop: ``doc_id``, ``text_id`` and ``places`` (0-based).

    ``text_id`` is a hash of the text, which tells texts with the same id apart.
    """
    # A template in enough documents has at least as many lines.
    # Saved, so that the join below knows its size and need not shuffle all lines' text for a short list.
    leaves = stages.save(_lines(docs).groupBy("leaf").agg(F.count("*").alias("n"))
                         .filter(F.col("n") >= min_documents).select("leaf"))
    lines = stages.save(_lines(docs).join(leaves, "leaf").withColumn("form", F.xxhash64("line")))

    forms = stages.save(lines.groupBy("leaf", "form").agg(F.first("line").alias("line"), F.count("*").alias("n")))
    members = stages.save(_repeated_forms(forms).union(_similar_forms(forms, min_documents)))
    found = lines.select("form", "doc_id").distinct().join(members, "form")
    recurring = (found.groupBy("template", "doc_id").agg(F.count("*")).groupBy("template")
                 .agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
                 .filter(F.col("n") >= min_documents))
    # A line stays only where it is the first of all its templates.
    dropped = stages.save(members.join(recurring, "template").groupBy("form")
                          .agg(F.min("first_id").alias("low"), F.max("first_id").alias("high")))
    first = F.col("doc_id").eqNullSafe(F.col("low")) & F.col("doc_id").eqNullSafe(F.col("high"))
    return (lines.select("form", "doc_id", "text_id", "place").join(dropped, "form").filter(~first)
            .groupBy("doc_id", "text_id").agg(F.collect_set("place").alias("places")))


def drop_boilerplate_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents without their boilerplate lines.

    No document is dropped, and one without such lines keeps its text as it
    is, null included. Adds ``n_dropped``; other columns stay.
    """
    stages = Stages(docs.sparkSession, "line-templates")
    dropped = boilerplate_lines(docs.select("doc_id", "text"), stages, min_documents)
    docs = docs.drop("n_dropped")
    # Numbered names keep the documents' own columns apart from those of the places.
    inner = (docs.withColumnsRenamed({c: f"_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")})
             .withColumn("text_id", F.xxhash64("text")))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("places", i))
    text = F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return (inner.join(dropped, ["doc_id", "text_id"], "left")
            .select(*[text.alias("text") if c == "text" else F.col(c) for c in inner.columns if c != "text_id"],
                    F.coalesce(F.size("places"), F.lit(0)).alias("n_dropped")).toDF(*docs.columns, "n_dropped"))


def documents_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without boilerplate lines, with their number."""
    return drop_boilerplate_lines(read_input(spark, base_dir, "documents", "doc_id", "text"))
