"""Secrets in documents: candidates by pattern, false alarms removed by a random forest.

Only DataFrame functions and Spark ML run here, all of them in the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.sampling import low_hashes
from clickloom.llm.storage import written

# A value given to a credential's name, up to the closing quote or white space; the password in a web
# address; or a long token with a digit.
_NAMES = "passw(?:or)?d|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|credential"
_ASSIGNED = rf"(?i:{_NAMES})[\"']?[ \t]{{0,3}}[:=][ \t]{{0,3}}"
_IN_ADDRESS = r"://[^\s/:@\"']*:"
_QUOTED = r"\"[^\n\"]{6,}(?=\")|'[^\n']{6,}(?=')"
_CANDIDATE = (
    rf"{_ASSIGNED}(?:{_QUOTED}|\"[^\s\"]{{6,}}|'[^\s']{{6,}}|[^\s\"']{{6,}})"
    rf"|{_IN_ADDRESS}[^\s/@\"']{{6,}}(?=@)"
    rf"|(?<![A-Za-z0-9+/_=-])(?![A-Za-z0-9+/_-]*{_ASSIGNED}[\"']?[^\s\"']{{6}})(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{{16,}}={{0,2}}"
)
_BEFORE_VALUE = rf"^(?:{_ASSIGNED}[\"']?|{_IN_ADDRESS})"

# Token formats that their issuers publish; a match is a finding for certain.
_KNOWN_FORMATS = (
    r"^(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[0-9A-Za-z-]{10,}"
    r"|AIza[0-9A-Za-z_-]{35}|sk_live_[0-9a-zA-Z]{24,}|glpat-[0-9A-Za-z_-]{20})$"
)
_MASK = "[SECRET]"

FEATURES = [
    "length", "digit_share", "upper_share", "symbol_share", "class_changes", "letter_changes",
    "word_cover", "named", "name_before", "words_before",
]


def _pieces(text: Column) -> tuple[Column, Column]:
    """The candidates of a text in order, and the text before each and after the last."""
    return F.regexp_extract_all(text, F.lit(_CANDIDATE), F.lit(0)), F.split(text, _CANDIDATE, -1)


def candidates(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per candidate of ``docs``: its place, value, neighbouring words and source."""
    found, around = _pieces(F.col("text"))
    each = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col("source").cast("string").alias("path"), F.col("text").cast("string").alias("text"))
        .withColumn("found", found)
        .where(F.size("found") > 0)
        .withColumn("around", around)
        .withColumn("row", F.monotonically_increasing_id())  # repeated documents are scanned each by itself
        .select("row", "doc_id", "path", F.posexplode(F.arrays_zip(F.col("found"), F.slice("around", 1, F.size("found")).alias("before"))))
    )
    fields = each.select("row", "doc_id", "path", F.col("pos").alias("nth"), F.col("col.found").alias("match"), F.col("col.before").alias("before"))
    upto = Window.partitionBy("row").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    value = F.regexp_replace("match", _BEFORE_VALUE, "")
    return fields.select(
        "row",
        "doc_id",
        "path",
        "nth",
        (F.sum(F.length("before") + F.length("match")).over(upto) - F.length(value)).alias("start"),
        value.alias("value"),
        (F.length("match") > F.length(value)).cast("double").alias("named"),
        F.lower(F.right("before", F.lit(60))).alias("before"),
    )


def _described(found: DataFrame, words: DataFrame) -> DataFrame:
    """``found`` with the forest's features; ``words`` is the dictionary, one ``word`` a row."""
    value, length = F.col("value"), F.greatest(F.length("value"), F.lit(1))
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    parts = found.select("row", "nth", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
    cover = parts.join(words, "word", "left_semi").groupBy("row", "nth").agg(F.sum(F.length("word")).alias("covered"))
    return (
        found.join(cover, ["row", "nth"], "left")
        .withColumn("length", length.cast("double"))
        .withColumn("digit_share", share("[0-9]"))
        .withColumn("upper_share", share("[A-Z]"))
        .withColumn("symbol_share", share("[^A-Za-z0-9]"))
        .withColumn("class_changes", share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]"))
        .withColumn("letter_changes", share("(?<=[aeiouAEIOU])[b-df-hj-np-tv-zB-DF-HJ-NP-TV-Z]|(?<=[b-df-hj-np-tv-zB-DF-HJ-NP-TV-Z])[aeiouAEIOU]"))
        .withColumn("word_cover", F.coalesce("covered", F.lit(0)) / length)
        .withColumn("name_before", F.col("before").rlike(_NAMES + "|key|login|auth").cast("double"))
        .withColumn("words_before", F.regexp_count("before", F.lit("[a-z]{2,}")).cast("double"))
    )


def common_words(docs: DataFrame, min_count: int = 20) -> DataFrame:
    """The dictionary: all-letter words that ``docs`` use at least ``min_count`` times, in their whole texts."""
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit("(?<![^ \\n])[a-z]{3,12}(?![^ \\n.,])"), F.lit(0))).alias("word"))
    return words.groupBy("word").count().where(F.col("count") >= min_count).select("word")


def label_findings(described: DataFrame) -> DataFrame:
    """Findings that are certain, with ``label`` 1 for a secret and 0 for a false alarm.

    Certain secrets have a published token format, or are random characters
    assigned to a credential's name. Certain false alarms are numbers, and
    values made of dictionary words. All others have no label and are left out."""
    random = (F.col("digit_share") > 0.15) & (F.col("class_changes") > 0.1) & (F.col("word_cover") < 0.4)
    label = F.when(F.col("value").rlike(_KNOWN_FORMATS) | ((F.col("named") == 1) & random), 1.0).when(
        (F.col("digit_share") + F.col("symbol_share") == 1) | (F.col("word_cover") > 0.7), 0.0
    )
    return described.withColumn("label", label).where("label IS NOT NULL")


def train_filter(labelled: DataFrame, per_label: int = 5_000) -> PipelineModel | None:
    """A random forest over ``FEATURES`` and the path, from at most ``per_label`` findings of each label.

    None if ``labelled`` lacks one of the two labels: nothing can be told apart then."""
    drawn = low_hashes(labelled.withColumn("turn", F.xxhash64("value", "doc_id", "nth")), "label", "turn", per_label)
    order = Window.partitionBy("label").orderBy("turn")
    sample = written(drawn.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label), "findings")
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=40, maxDepth=6, seed=1, subsamplingRate=0.7)
    hashed_path = FeatureHasher(inputCols=["path"], outputCol="path_hash", numFeatures=32)
    return Pipeline(stages=[hashed_path, VectorAssembler(inputCols=[*FEATURES, "path_hash"], outputCol="features"), forest]).fit(
        sample.fillna({"path": ""})
    )


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """Secrets in the whole texts of ``docs`` (``doc_id``, ``text``, ``source``).

    ``labelled`` holds findings as ``label_findings`` returns them, from
    reviews say; without it the certain findings of ``docs`` are used.

    Returns ``doc_id``, ``nth`` (the candidate's number in its text),
    ``start`` (characters before the value), ``length``, ``value_sha256`` and
    ``score``. Null and empty texts have none, nor has an empty table. A repeated
    document has its secrets once for each copy. Without
    findings of both labels only the secrets that are certain by
    ``label_findings`` are returned, with score 1.
    """
    found = written(candidates(docs), "candidates")
    described = written(_described(found, common_words(docs)), "described")
    model = train_filter(label_findings(described) if labelled is None else labelled)
    if model is None:
        scored = label_findings(described).withColumn("score", F.col("label"))
    else:
        scored = model.transform(described.fillna({"path": ""})).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.where(F.col("score") >= threshold).select(
        "doc_id", "nth", "start", F.col("length").cast("int").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score"
    )


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret's value replaced by a mark; all rows and columns stay.

    ``n_chars`` is counted anew where the text changed. Rows with a null id are left as they are."""
    hits = find_secrets(docs).groupBy("doc_id").agg(F.collect_set("nth").alias("hits")).withColumnRenamed("doc_id", "hit_id")
    found, around = _pieces(F.col("row.text"))

    def masked(i: Column) -> Column:
        match = F.get(F.col("found"), i)
        hidden = F.concat(F.regexp_extract(match, _BEFORE_VALUE, 0), F.lit(_MASK))
        return F.concat(F.get(F.col("around"), i), F.coalesce(F.when(F.array_contains("hits", i), hidden).otherwise(match), F.lit("")))

    joined = docs.select(F.struct("*").alias("row")).join(hits, F.col("row.doc_id") == F.col("hit_id"), "left")
    rebuilt = joined.withColumn("found", F.when(F.col("hits").isNotNull(), found)).withColumn("around", F.when(F.col("hits").isNotNull(), around))
    text = F.when(F.col("hits").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(0), F.size("found")), masked), "")
    )
    return rebuilt.withColumn("masked", text).select(
        *[
            F.col("masked").alias("text") if name == "text"
            else F.when(F.col("hits").isNull(), F.col("row.n_chars")).otherwise(F.length("masked")).alias("n_chars") if name == "n_chars"
            else F.col("row")[name].alias(name)
            for name in docs.columns
        ]
    )
