"""Text dictionaries: token norms, label files and the event vocabulary.

Each dictionary arrives as numbered text lines. A line is stripped of outer
ASCII white space and split on commas; only lines with exactly two fields are
entries, and for a repeated key the last usable line wins. Everything is a
DataFrame transformation, so a dictionary is never read on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.functions.text import ascii_lower, decimal_value, strip_ascii

LABEL_FILES = ("timewindow", "event_map", "partner_map")
VOCABULARY_FILE = "event"
NORM_FILE = "norm"
EVENT_LABEL_FILES = (*LABEL_FILES, VOCABULARY_FILE)

# Label given to a vocabulary event type that the event-label file does not name ("other").
OTHER_LABEL = "其他"


def read_dictionary_files(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Lines of UTF-8 dictionary files, given as dictionary name to path: dict_file, line_no and line.

    Only a newline ends a line, and the one at the end of a file starts no
    further line. Each file is read whole; dictionaries are small.
    """
    tables = []
    for name, path in files.items():
        lines = F.split(F.regexp_replace("value", "\n\\z", ""), "\n", -1)
        whole = spark.read.text(path, wholetext=True).filter(F.col("value") != "")
        numbered = whole.select(F.posexplode(lines).alias("_at", "line"))
        tables.append(numbered.select(F.lit(name).alias("dict_file"), (F.col("_at") + 1).cast("bigint").alias("line_no"), "line"))
    return reduce(DataFrame.unionByName, tables)


def _split_lines(lines: DataFrame) -> DataFrame:
    stripped = strip_ascii(F.col("line"))
    return lines.withColumn("_stripped", stripped).withColumn(
        "_fields", F.split(F.col("_stripped"), ",", -1)
    )


def _numeric_lines(norm_lines: DataFrame) -> DataFrame:
    """Norm lines with their key, number and usability."""
    parts = _split_lines(norm_lines)
    two = F.size("_fields") == 2
    number = F.when(two, decimal_value(F.get(F.col("_fields"), 1)))
    return parts.select(
        F.lit(NORM_FILE).alias("dict_file"),
        "line_no",
        "line",
        F.when(two, F.get(F.col("_fields"), 0)).alias("key"),
        number.alias("number"),
        F.when(~two, F.lit("fields")).when(number.isNull(), F.lit("number")).alias("_bad"),
    )


def _label_lines(label_lines: DataFrame) -> DataFrame:
    """Label lines of the three key-label files with their key, label and usability."""
    parts = _split_lines(label_lines.filter(F.col("dict_file").isin(*LABEL_FILES)))
    two = F.size("_fields") == 2
    return parts.select(
        "dict_file",
        "line_no",
        "line",
        F.when(two, F.get(F.col("_fields"), 0)).alias("key"),
        F.when(two, F.get(F.col("_fields"), 1)).alias("label"),
        F.when(~two, F.lit("fields")).alias("_bad"),
    )


def numeric_dictionary(norm_lines: DataFrame) -> DataFrame:
    """Token to norm from ``token,number`` lines; malformed lines skipped, last line wins."""
    usable = _numeric_lines(norm_lines).filter(F.col("_bad").isNull())
    return usable.groupBy(F.col("key").alias("token")).agg(
        F.max_by("number", "line_no").alias("norm")
    )


def label_dictionary(label_lines: DataFrame) -> DataFrame:
    """Key to label for the time-window, event-label and partner-label files."""
    usable = _label_lines(label_lines).filter(F.col("_bad").isNull())
    return usable.groupBy("dict_file", "key").agg(F.max_by("label", "line_no").alias("label"))


def vocabulary_list(label_lines: DataFrame) -> DataFrame:
    """Event vocabulary: one stripped entry per line in line order, blanks and repeats kept."""
    events = label_lines.filter(F.col("dict_file") == VOCABULARY_FILE)
    w = Window.partitionBy("dict_file").orderBy("line_no")
    return events.select(
        F.row_number().over(w).cast("int").alias("position"),
        strip_ascii(F.col("line")).alias("entry"),
    )


def event_labels(label_lines: DataFrame) -> DataFrame:
    """Label of each vocabulary event type, in its own spelling and in lower case.

    The label is looked up through the ASCII lower-case form in the event-label
    file and defaults to ``其他`` (other). A type counts as known only when spelled
    like a vocabulary entry or its lower-case form.
    """
    vocab = vocabulary_list(label_lines).select("entry").distinct()
    labels = label_dictionary(label_lines).filter(F.col("dict_file") == "event_map")
    keyed = vocab.withColumn("_low", ascii_lower(F.col("entry")))
    joined = keyed.join(labels.select(F.col("key").alias("_low"), "label"), "_low", "left")
    both = joined.select(
        F.explode(F.array("entry", "_low")).alias("event_type"),
        F.coalesce("label", F.lit(OTHER_LABEL)).alias("label"),
    )
    return both.distinct()


def dictionary_rejects(norm_lines: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Dictionary lines that are not used, with the reason.

    ``fields`` when a line does not have exactly two fields, ``number`` when a
    norm is not a decimal number, ``superseded`` when a later usable line of the
    same file has the same key.
    """
    norms = _numeric_lines(norm_lines).drop("number")
    labels = _label_lines(label_lines).drop("label")
    lines = norms.unionByName(labels)
    usable = F.col("_bad").isNull()
    last = F.max(F.when(usable, F.col("line_no"))).over(
        Window.partitionBy("dict_file", "key")
    )
    reason = F.when(~usable, F.col("_bad")).when(
        F.col("line_no") < last, F.lit("superseded")
    )
    return lines.select(
        "dict_file", "line_no", "line", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


# Reference SQL (DuckDB) over the line tables.
_STRIP_SQL = "regexp_replace(line, '^[ \\t\\n\\x0b\\f\\r]+|[ \\t\\n\\x0b\\f\\r]+$', '', 'g')"
_NUMBER_SQL = (
    "CASE WHEN regexp_full_match(trim(v, ' \t\n\x0b\f\r'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    " OR regexp_full_match(lower(trim(v, ' \t\n\x0b\f\r')), '[+-]?(inf|infinity|nan)')"
    " THEN TRY_CAST(trim(v, ' \t\n\x0b\f\r') AS DOUBLE) END"
)

NUMERIC_DICTIONARY_SQL = (
    "SELECT k AS token, arg_max(n, line_no) AS norm FROM (SELECT line_no, f[1] AS k, " + _NUMBER_SQL.replace("v", "f[2]")
    + f" AS n FROM (SELECT line_no, str_split({_STRIP_SQL}, ',') AS f FROM norm_lines) WHERE len(f) = 2)"
    " WHERE n IS NOT NULL GROUP BY k"
)

LABEL_DICTIONARY_SQL = (
    "SELECT dict_file, f[1] AS key, arg_max(f[2], line_no) AS label FROM (SELECT dict_file, line_no,"
    f" str_split({_STRIP_SQL}, ',') AS f FROM label_lines WHERE dict_file IN ('timewindow', 'event_map', 'partner_map'))"
    " WHERE len(f) = 2 GROUP BY dict_file, f[1]"
)

VOCABULARY_LIST_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS position, {_STRIP_SQL} AS entry"
    " FROM label_lines WHERE dict_file = 'event'"
)

# Lower-case ASCII letters only.
_ASCII_LOWER_SQL = "translate({x}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EVENT_LABELS_SQL = (
    "SELECT DISTINCT unnest([v.entry, " + _ASCII_LOWER_SQL.format(x="v.entry") + "]) AS event_type,"
    f" coalesce(d.label, '{OTHER_LABEL}') AS label FROM ({VOCABULARY_LIST_SQL}) v"
    f" LEFT JOIN ({LABEL_DICTIONARY_SQL}) d ON d.dict_file = 'event_map' AND d.key = "
    + _ASCII_LOWER_SQL.format(x="v.entry")
)

DICTIONARY_REJECTS_SQL = (
    "WITH l AS (SELECT 'norm' AS dict_file, line_no, line, f, CASE WHEN len(f) <> 2 THEN 'fields'"
    " WHEN (" + _NUMBER_SQL.replace("v", "f[2]") + ") IS NULL THEN 'number' END AS bad"
    f" FROM (SELECT line_no, line, str_split({_STRIP_SQL}, ',') AS f FROM norm_lines)"
    " UNION ALL SELECT dict_file, line_no, line, f, CASE WHEN len(f) <> 2 THEN 'fields' END AS bad"
    f" FROM (SELECT dict_file, line_no, line, str_split({_STRIP_SQL}, ',') AS f FROM label_lines"
    " WHERE dict_file IN ('timewindow', 'event_map', 'partner_map'))),"
    " last AS (SELECT dict_file, f[1] AS k, max(line_no) AS last_no FROM l WHERE bad IS NULL GROUP BY dict_file, f[1])"
    " SELECT l.dict_file, l.line_no, l.line, coalesce(l.bad, 'superseded') AS reason FROM l"
    " LEFT JOIN last ON l.bad IS NULL AND l.dict_file = last.dict_file AND l.f[1] = last.k"
    " WHERE l.bad IS NOT NULL OR l.line_no < last.last_no"
)
