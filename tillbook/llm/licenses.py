"""Licence scans in DataFrame functions alone: TF-IDF cosine to templates, then inheritance.

A file's own notice decides its licence. A file without one takes that of the licence file in the
nearest directory above it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import skew_aware_join
from tillbook.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LicenseTemplate,
)
from tillbook.sources.scratch import materialize

UNRECOGNISED = "NOASSERTION"

_WORD = r"[0-9]+(?:\.[0-9]+){1,3}|[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LINE_BREAK = r"\n|[.!?] +(?=\S)"
_LICENSE_FILE = r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][\w-]*(\.\d+)*)?(\.(txt|md|rst|lesser|lib))?\z"
# A word in this share of the files or fewer is as rare as any, whatever the corpus's size.
_IDF_SMOOTHING = 0.01


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_similarity: float = 0.8,
) -> DataFrame:
    """The licence of each file ``(doc_id, path, text)``, where a path starts with its repository.

    Returns ``doc_id``, ``path``, ``license``, ``origin``, ``similarity`` and ``license_path``, the
    file that states it. ``origin`` is ``header``, ``license_file`` or ``inherited``. Where nothing
    applies, these four are null.

    Notices are sought in the whole text: in each line or sentence made mostly of the templates'
    words, and in each run of such lines. A licence file is also compared as a whole. The best
    cosine of ``min_similarity`` or more wins, though "all rights reserved" yields to any licence.
    Ties go to the longer template, and then to the first licence and path by name. A licence file
    that matches nothing is ``UNRECOGNISED``, and hides the licences above it.

    A null text has no notice, and a file with a null path inherits nothing. Each input row gives
    one row, whatever its ID or path, and other columns are ignored.
    """
    vocabulary = sorted(
        {w for t in templates for w in re.findall(_WORD, t.text.lower())}
    )
    markers = sorted({template.marker for template in templates})
    read = materialize(_extract_passages(files, vocabulary, markers), "passages")

    notices = read.select("row", F.explode("passages").alias("passage"))
    matches = _match_templates(
        notices.select("passage").distinct(),
        _compute_idf(read),
        templates,
        min_similarity,
    )
    own = skew_aware_join(
        notices, materialize(matches, "license-matches"), "passage", "inner"
    )
    own = materialize(
        own.groupBy("row").agg(F.min("match").alias("match")), "own-licenses"
    )
    return _inherit_directory_licenses(
        read.select("row", "doc_id", "path", "is_license").join(own, "row", "left")
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _extract_passages(
    files: DataFrame, vocabulary: list[str], markers: list[str]
) -> DataFrame:
    """For each file, the template ``terms`` that it uses and the ``passages`` worth comparing."""

    def describe(words: Column) -> Column:
        known = F.filter(words, lambda word: word.isin(vocabulary))
        return F.struct(words.alias("words"), known.alias("known"))

    def notice_or_gap(line: Column) -> Column:
        """A notice line's words, a tab for a blank line, or a line feed for any other."""
        n_words = F.array_size(line["words"])
        is_notice = 2 * F.array_size(line["known"]) >= n_words
        notice = F.when(n_words == 0, "\t").when(
            is_notice, F.array_join(line["words"], " ")
        )
        return notice.otherwise("\n")

    lowered = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    lines = F.transform(F.transform(F.split(lowered, _LINE_BREAK), _tokenize), describe)
    # A generator makes the lines a column of their own, which later steps can't compute again.
    split = files.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.col("path").cast("string"),
        F.explode(F.array(lines)).alias("lines"),
    )

    is_license = F.coalesce(F.col("path").rlike(_LICENSE_FILE), F.lit(False))
    single = F.transform("lines", notice_or_gap)
    runs = [F.split(F.array_join(single, " "), gap) for gap in ("[\t\n]", "\n")]
    whole = F.array(F.when(is_license, F.array_join(F.flatten("lines.words"), " ")))
    marker = rf"(?<!\S)({'|'.join(map(re.escape, markers))})(?!\S)"
    marked = F.filter(
        F.concat(single, *runs, whole), lambda passage: passage.rlike(marker)
    )
    tidied = F.transform(marked, lambda passage: F.array_join(_tokenize(passage), " "))
    terms = F.array_distinct(F.flatten("lines.known"))
    has_marker = F.exists(terms, lambda term: term.isin(markers))
    return split.select(
        "row",
        "doc_id",
        "path",
        is_license.alias("is_license"),
        terms.alias("terms"),
        F.when(has_marker, F.array_distinct(tidied)).alias("passages"),
    )


def _smoothed_idf(share: Column) -> Column:
    return 1 + F.log((1 + _IDF_SMOOTHING) / (share + _IDF_SMOOTHING))


def _compute_idf(read: DataFrame) -> DataFrame:
    """The inverse document frequency of the templates' words, over all files."""
    terms = read.select(F.explode("terms").alias("term")).groupBy("term")
    return materialize(
        terms.agg(_smoothed_idf(F.count("*") / read.count()).alias("idf")), "idf"
    )


def _build_tfidf_vectors(
    texts: DataFrame, key: str, text: str, idf: DataFrame
) -> DataFrame:
    """Rows of ``key``, ``term`` and ``weight``. A word that no template has counts as rare."""
    counts = texts.select(
        key, F.explode(_tokenize(F.lower(text))).alias("term")
    ).groupBy(key, "term")
    weight = (1 + F.log("count")) * F.coalesce("idf", _smoothed_idf(F.lit(0)))
    length = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(key)))
    # There is at most one IDF for each word of the templates.
    weighted = counts.count().join(F.broadcast(idf), "term", "left")
    return weighted.select(key, "term", (weight / length).alias("weight"))


def _match_templates(
    passages: DataFrame,
    idf: DataFrame,
    templates: Sequence[LicenseTemplate],
    min_similarity: float,
) -> DataFrame:
    """Each ``passage`` that resembles a template, with its best ``match``. Lower sorts better."""
    listed = passages.sparkSession.range(1).select(
        F.posexplode(F.lit([list(template) for template in templates])).alias(
            "template", "fields"
        )
    )
    listed = listed.select(
        "template",
        *[
            F.col("fields")[i].alias(name)
            for i, name in enumerate(LicenseTemplate._fields)
        ],
    )
    postings = _build_tfidf_vectors(listed, "template", "text", idf).withColumnRenamed(
        "weight", "theirs"
    )
    about = listed.select(
        "template", "license", "marker", F.length("text").alias("length")
    )
    postings = postings.join(F.broadcast(about), "template")

    keyed = passages.withColumn("digest", F.md5("passage"))
    cosines = (
        _build_tfidf_vectors(keyed, "digest", "passage", idf)
        .join(F.broadcast(postings), "term")
        .groupBy("digest", "template", "license", "length")
        .agg(
            F.round(F.sum(F.col("weight") * F.col("theirs")), 6).alias("similarity"),
            F.bool_or(F.col("term") == F.col("marker")).alias("has_marker"),
        )
        .filter(F.col("has_marker") & (F.col("similarity") >= min_similarity))
    )
    match = _ranked_match(F.col("license"), F.col("similarity"), F.col("length"))
    best = cosines.groupBy("digest").agg(F.min(match).alias("match"))
    return keyed.join(best, "digest").select("passage", "match")


def _ranked_match(name: Column, similarity: Column, length: Column) -> Column:
    return F.struct(
        F.array_position(F.lit([ALL_RIGHTS_RESERVED, UNRECOGNISED]), name).alias(
            "vagueness"
        ),
        (-similarity).alias("distance"),
        (-length).alias("shortness"),
        name.alias("license"),
    )


def _inherit_directory_licenses(files: DataFrame) -> DataFrame:
    """Join each distinct directory to its licensed ancestors, and take the deepest."""
    unrecognised = _ranked_match(
        F.lit(UNRECOGNISED), F.lit(None).cast("double"), F.lit(0)
    )
    match = F.coalesce("match", F.when(F.col("is_license"), unrecognised))
    files = files.withColumns(
        {
            "own": F.when(match.isNotNull(), F.struct(match.alias("match"), "path")),
            "directory": F.regexp_extract("path", "(?s)^.*/", 0),
        }
    )
    licensed = files.filter("is_license").groupBy(F.col("directory").alias("ancestor"))
    licensed = materialize(
        licensed.agg(F.min("own").alias("grant")), "licensed-directories"
    )

    depths = F.explode(F.sequence(F.lit(0), F.regexp_count("directory", F.lit("/"))))
    ancestor = F.expr(
        "if(depth = 0, '', concat(substring_index(directory, '/', depth), '/'))"
    )
    ancestors = files.select("directory").distinct().withColumn("depth", depths)
    nearest = (
        skew_aware_join(
            ancestors.withColumn("ancestor", ancestor), licensed, "ancestor", "inner"
        )
        .groupBy("directory")
        .agg(F.max_by("grant", "depth").alias("inherited"))
    )
    grant = F.coalesce("own", "inherited")
    origin = (
        F.when(F.col("is_license"), "license_file")
        .when(F.col("own").isNotNull(), "header")
        .when(F.col("inherited").isNotNull(), "inherited")
    )
    return skew_aware_join(
        files, materialize(nearest, "inherited-licenses"), "directory"
    ).select(
        "doc_id",
        "path",
        grant["match"]["license"].alias("license"),
        origin.alias("origin"),
        (-grant["match"]["distance"]).alias("similarity"),
        grant["path"].alias("license_path"),
    )
